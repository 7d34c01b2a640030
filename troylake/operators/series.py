"""Operators on keyed series of raw rows that avoid shuffling a whole series to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.numbers import safe_subtract, min_max_scale, percent_change
from troylake.operators.joins import lookup_join
from troylake.operators.slices import RangeSlices
from troylake.runtime.scratch import materialize_for_join


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this keeps NaN values."""
    for name in columns:
        df = df.where(F.col(name).isNotNull())
    return df


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the latest ``n`` rows per key, ranked by ``recency`` (1 is the latest).

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per key.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return df.withColumn("recency", F.row_number().over(recency_window)).where(
        F.col("recency") <= n
    )


def get_latest_version(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, returning the keys and ``order`` columns of the row that sorts last."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_last"))
        .select(*keys, "_last.*")
    )


def get_latest_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest value of each column per key. Values may come from different rows.

    Each is a struct of the ``order`` columns and ``value``, from a row where all are non-null.
    """

    def latest_non_null(name: str) -> Column:
        is_complete = F.least(*(F.col(column).isNotNull() for column in (*order, name)))
        return F.max(
            F.when(is_complete, F.struct(*order, F.col(name).alias("value")))
        ).alias(name)

    return df.groupBy(*keys).agg(*map(latest_non_null, columns))


def with_group_stats(
    df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row, using a join instead of a window.

    Rows with a null key belong to no series and get null aggregates.
    """
    stats_df = df.groupBy(*keys).agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    return lookup_join(df, materialize_for_join(stats_df), keys, "left")


def with_min_max_scaled(
    df: DataFrame, keys: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Min-max scale columns to [0, 1] within each key, and add them under their ``aliases``.

    The result defaults to 0.5 if the value or key is null, or the range is zero.
    """
    min_max_stats, scaled_columns = {}, []
    for name, alias in aliases.items():
        min_col, max_col = f"_low_{name}", f"_high_{name}"
        min_max_stats |= {min_col: F.min(name), max_col: F.max(name)}
        offset, value_range = (
            safe_subtract(F.col(column), F.col(min_col)) for column in (name, max_col)
        )
        scaled_columns.append(
            min_max_scale(offset, F.lit(0.0), value_range).alias(alias)
        )
    return with_group_stats(df, keys, min_max_stats).select(
        *df.columns, *scaled_columns
    )


def compute_pct_changes(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Return the given columns, plus the ``previous`` value of ``column`` and its ``change_pct``.

    Ties in ``order`` are broken by the value. A key's first row uses its own value as ``previous``.
    """
    value, previous = F.col(column), F.col("previous")
    return (
        RangeSlices(drop_nulls(df, *keys, *order, column), keys, [*order, column])
        .with_previous(column, "previous")
        .withColumn("previous", F.coalesce(previous, value))
        .withColumn("change_pct", percent_change(value, previous))
    )
