"""Declarative data quality checks, evaluated across multiple models in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troylake.operators.joins import union_all


class ChecksFailedError(Exception):
    """Raised in strict mode when a report contains a failed check."""


def is_out_of_range(
    value: Column, low: Column, high: Column, inclusive: bool = True
) -> Column:
    """Return true where ``value`` is out of bounds. Null bounds are ignored; null values pass."""
    if inclusive:
        return (value < low) | (value > high)
    return (value <= low) | (value >= high)


@dataclass(frozen=True)
class NotNull:
    """Counts each null value as a failure.

    For a deduplicated model, set ``once_per`` to its other columns. The check can then run before
    deduplication, which avoids shuffling the rows that pass.
    """

    name: ClassVar[str] = "not_null"
    column: str
    once_per: tuple[str, ...] = ()

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange:
    """Counts each value that is out of bounds by more than ``slack`` as a failure."""

    name: ClassVar[str] = "accepted_range"
    column: str
    min_value: float | None = None
    max_value: float | None = None
    inclusive: bool = True
    slack: float = 0.0

    def fails(self) -> Column:
        low = F.lit(self.min_value).cast("double") - self.slack
        high = F.lit(self.max_value).cast("double") + self.slack
        return is_out_of_range(F.col(self.column), low, high, self.inclusive)


@dataclass(frozen=True)
class Unique:
    """Counts one failure per distinct non-null value that is duplicated within a series."""

    name: ClassVar[str] = "unique"
    column: str
    within: tuple[str, ...] = ("source_id",)

    @property
    def key(self) -> tuple[str, ...]:
        return (*self.within, self.column)

    def fails(self) -> Column:
        """Return true for groups with duplicates. Requires row counts aggregated by ``key``."""
        return F.col(self.column).isNotNull() & (F.col("_copies") > 1)


Check = NotNull | AcceptedRange | Unique
ChecksByModel = Mapping[str, Sequence[Check]]


def stack_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Union several models into one DataFrame, with a ``model`` column identifying each."""
    labelled_dfs = (df.withColumn("model", F.lit(name)) for name, df in models.items())
    return union_all(labelled_dfs, fill_missing=True)


def validate(stacked_df: DataFrame, checks: ChecksByModel) -> DataFrame:
    """Run each model's checks and return a report of ``model, column_name, check_name, failures,
    passed``.

    Extra passes are needed only when a model has more than one uniqueness check.
    """
    passes: list[dict[str, list[Check]]] = [{}]
    for model, model_checks in checks.items():
        passes[0][model] = [
            check for check in model_checks if not isinstance(check, Unique)
        ]
        for i, unique_check in enumerate(
            check for check in model_checks if isinstance(check, Unique)
        ):
            if i == len(passes):
                passes.append({})
            passes[i].setdefault(model, []).append(unique_check)
    report = union_all(
        _count_failures(stacked_df, pass_checks) for pass_checks in passes
    )
    return report.withColumn("passed", F.col("failures") == 0)


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``ChecksFailedError`` listing the report's failed checks, if there are any."""
    failed_checks = sorted(
        f"{row.model}.{row.column_name} {row.check_name} ({row.failures})"
        for row in report.where(~F.col("passed")).collect()
    )
    if failed_checks:
        raise ChecksFailedError("Failed checks: " + ", ".join(failed_checks))


def _count_failures(stacked_df: DataFrame, checks: ChecksByModel) -> DataFrame:
    """Count row-level failures within the uniqueness checks' groups, then sum them per model.

    The n-th row-level check of every model shares one counter column to keep shuffled rows narrow.
    """
    grouping_keys: dict[str, list[Column]] = {}
    counters: dict[str, list[Column]] = {}
    count_once_models: dict[str, list[str]] = {}
    is_duplicate = F.lit(False)
    row_filter = F.lit(False)
    report_rows = []
    for model, model_checks in checks.items():
        in_model = F.col("model") == model
        for i, check in enumerate(model_checks):
            counter = "_repeats" if isinstance(check, Unique) else f"_failed_{i}"
            if isinstance(check, Unique):
                is_duplicate |= in_model & check.fails()
                row_filter = in_model | row_filter
            else:
                row_filter |= in_model & check.fails()
                counters.setdefault(counter, []).append(F.when(in_model, check.fails()))
            for name in _get_grouping_columns(check):
                grouping_keys.setdefault(name, []).append(F.when(in_model, F.col(name)))
                count_once_models.setdefault(counter, []).append(model)
            report_rows.append(
                _build_report_row(model, check, F.sum(F.when(in_model, F.col(counter))))
            )

    def sum_failures(counter: str) -> Column:
        count_once = F.col("model").isin(count_once_models.get(counter, []))
        return F.sum(
            F.when(count_once, F.least(counter, F.lit(1))).otherwise(F.col(counter))
        )

    filtered_df = stacked_df.where(row_filter)
    group_counts_df = filtered_df.groupBy(
        "model",
        *(F.coalesce(*exprs).alias(name) for name, exprs in grouping_keys.items()),
    ).agg(
        F.count("*").alias("_copies"),
        *(
            F.count_if(F.coalesce(*conditions)).alias(name)
            for name, conditions in counters.items()
        ),
    )
    model_counts_df = group_counts_df.groupBy("model").agg(
        F.count_if(is_duplicate).alias("_repeats"),
        *(sum_failures(name).alias(name) for name in counters),
    )
    return model_counts_df.agg(F.array(*report_rows).alias("lines")).select(
        F.inline("lines")
    )


def _get_grouping_columns(check: Check) -> tuple[str, ...]:
    if isinstance(check, Unique):
        return check.key
    return check.once_per if isinstance(check, NotNull) else ()


def _build_report_row(model: str, check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.name).alias("check_name"),
        F.coalesce(failures, F.lit(0)).alias("failures"),
    )
