"""Helpers for fitting one small model per instrument on the executors.

An instrument has at most one entry per calendar month, so its history fits in a single row. Python
then receives many instruments per Arrow batch, avoiding the overhead of one UDF call per group.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.numbers import EPSILON
from troylake.operators.series import drop_nulls
from troylake.runtime.session import register_pickle_by_value

MIN_MONTHS = 24


def build_histories(
    monthly_df: DataFrame, columns: Sequence[str], min_months: int = MIN_MONTHS
) -> DataFrame:
    """Collect each instrument's months into a sorted array, returning ``source_id, history``.

    Months with a null in any of ``columns`` are dropped, as are instruments with fewer than
    ``min_months`` remaining.
    """
    history = F.sort_array(F.collect_list(F.struct("month", *columns)))
    return (
        drop_nulls(monthly_df, *columns)
        .groupBy("source_id")
        .agg(history.alias("history"))
        .where(F.size("history") >= min_months)
    )


def build_rate_histories(returns: DataFrame) -> DataFrame:
    """Build ``rate_change`` and ``return_1m`` histories for instruments whose rate changes vary."""
    rate_changes = F.col("history.rate_change")
    return build_histories(returns, ["rate_change", "return_1m"]).where(
        F.array_max(rate_changes) - F.array_min(rate_changes) >= EPSILON
    )


def to_matrices(history: pa.ListArray) -> list[np.ndarray]:
    """Convert each history in a batch to a matrix of shape (months, columns)."""
    _, *columns = history.flatten().flatten()
    stacked = np.column_stack([column.to_numpy() for column in columns])
    return np.split(stacked, np.cumsum(history.value_lengths().to_numpy()))[:-1]


def fit_per_instrument(
    histories: DataFrame,
    fit_fn: Callable[[np.ndarray], Sequence[float]],
    param_names: Sequence[str],
) -> DataFrame:
    """Apply ``fit_fn`` to each history, returning ``source_id, month_count`` and its parameters."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            params = np.array(
                [fit_fn(matrix) for matrix in to_matrices(batch["history"])]
            )
            month_counts = batch["history"].value_lengths().cast(pa.int32())
            param_columns = params.reshape(batch.num_rows, len(param_names)).T
            column_names = ["source_id", "month_count", *param_names]
            yield pa.record_batch(
                [batch["source_id"], month_counts, *param_columns], column_names
            )

    register_pickle_by_value()
    param_schema = ", ".join(f"{name} double" for name in param_names)
    return histories.mapInArrow(
        fit_batches, f"source_id string, month_count int, {param_schema}"
    )
