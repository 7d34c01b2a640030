"""Trailing-window statistics for two aligned series with one row per key and period.

The correlation uses centred moments, because raw sums suffer catastrophic cancellation on nearly
constant series. Spark recomputes a sliding frame for every row, so long windows are instead built
by merging two running aggregates with the update formula of Chan, Golub and LeVeque (1983).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from troylake.functions.numbers import has_variation

_MAX_SLIDING_FRAME_ROWS = 16


@dataclass(frozen=True)
class TrailingWindow:
    """The current row and up to ``size - 1`` preceding rows per key, regardless of time gaps."""

    keys: Sequence[str]
    order: str
    size: int

    @property
    def in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.order)

    @property
    def frame(self) -> WindowSpec:
        return self.in_order.rowsBetween(1 - self.size, Window.currentRow)


def moment_columns(x: Column, y: Column, window: TrailingWindow) -> list[Column]:
    """Return the count and the sums of values, squares and products for a rolling regression."""
    terms = {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y}
    return [
        F.count("*").over(window.frame).alias("n"),
        *(F.sum(term).over(window.frame).alias(name) for name, term in terms.items()),
    ]


def with_correlation(
    rows: DataFrame, x: str, y: str, window: TrailingWindow, alias: str
) -> DataFrame:
    """Add ``window_rows`` and Pearson's r, which is null where either series is constant."""
    numbered_df = rows.withColumns(
        {"_x": F.col(x), "_y": F.col(y), "_row": F.row_number().over(window.in_order)}
    )
    with_stats = (
        _with_sliding_stats
        if window.size <= _MAX_SLIDING_FRAME_ROWS
        else _with_blockwise_stats
    )
    x_varies, y_varies = (
        has_variation(F.col(f"_low_{series}"), F.col(f"_high_{series}"))
        for series in "xy"
    )
    correlation = F.try_divide("_xy", F.sqrt("_xx") * F.sqrt("_yy"))
    return with_stats(numbered_df, window).select(
        *rows.columns,
        F.least("_row", F.lit(window.size)).alias("window_rows"),
        F.when(x_varies & y_varies, correlation).alias(alias),
    )


def _dispersion_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the variance, covariance, min and max of both series."""
    return {
        "xx": F.var_pop("_x"),
        "yy": F.var_pop("_y"),
        "xy": F.covar_pop("_x", "_y"),
        **{f"low_{series}": F.min(f"_{series}") for series in "xy"},
        **{f"high_{series}": F.max(f"_{series}") for series in "xy"},
    }


def _with_sliding_stats(rows: DataFrame, window: TrailingWindow) -> DataFrame:
    """Add the ``_dispersion_aggregates`` columns, computed over a sliding frame."""
    return rows.withColumns(
        {
            f"_{name}": agg.over(window.frame)
            for name, agg in _dispersion_aggregates().items()
        }
    )


def _with_blockwise_stats(rows: DataFrame, window: TrailingWindow) -> DataFrame:
    """Add the same columns as ``_with_sliding_stats``, at a cost independent of the window size.

    The variances and covariance are scaled by a common factor. The series is split into blocks of
    the window size, so each window is a suffix of one block plus a prefix of the next. A window
    within a single block is counted twice, which does not affect its correlation.
    """
    block_window = Window.partitionBy(*window.keys, "_block")
    aggregates = {
        "n": F.count("*"),
        "x": F.avg("_x"),
        "y": F.avg("_y"),
        **_dispersion_aggregates(),
    }

    def running_stats(order: Column) -> Column:
        running_frame = block_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.struct(
            *(agg.over(running_frame).alias(name) for name, agg in aggregates.items())
        )

    head, tail = F.col("_head"), F.col("_tail")
    series_window = Window.partitionBy(*window.keys).orderBy("_block", window.order)
    weight = head["n"] * tail["n"] / (head["n"] + tail["n"])
    merged_stats = {}
    for a, b in ("xx", "yy", "xy"):
        within_block_sum = head["n"] * head[a + b] + tail["n"] * tail[a + b]
        merged_stats[f"_{a}{b}"] = within_block_sum + weight * (head[a] - tail[a]) * (
            head[b] - tail[b]
        )
    for series in "xy":
        merged_stats[f"_low_{series}"] = F.least(
            head[f"low_{series}"], tail[f"low_{series}"]
        )
        merged_stats[f"_high_{series}"] = F.greatest(
            head[f"high_{series}"], tail[f"high_{series}"]
        )
    return (
        rows.withColumn("_block", F.ceil(F.col("_row") / window.size))
        .withColumn("_tail", running_stats(F.desc(window.order)))
        .withColumn("_head", running_stats(F.asc(window.order)))
        .withColumn(
            "_tail", F.coalesce(F.lag(tail, window.size - 1).over(series_window), head)
        )
        .withColumns(merged_stats)
    )
