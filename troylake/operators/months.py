"""Operators on monthly series with one row per key and ``month``.

Series length is bounded by the number of months, so windows partitioned by key are safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import month_index


def latest_value(value: Column, time: Column | str) -> Column:
    """Aggregate to the latest non-null ``value`` by ``time``, which must be unique."""
    time = F.col(time) if isinstance(time, str) else time
    return F.max_by(value, F.when(value.isNotNull(), time))


def value_at_month_offset(
    value: Column | str, months: int, keys: Sequence[str] = ("source_id",)
) -> Column:
    """Return the series' value exactly ``months`` calendar months later (earlier if negative).

    The result is null if that ``month`` has no row, whereas a row-based lag would skip the gap.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(month_index("month"))
        .rangeBetween(months, months)
    )
    return F.first(value).over(window)


def forward_fill_months(
    df: DataFrame, keys: Sequence[str], through: Column
) -> DataFrame:
    """Forward-fill missing months in each series, extending its last row up to ``through``.

    ``months_stale`` is the number of months a row was carried forward.
    """
    month = month_index("month")
    next_row_month = F.lead(month).over(Window.partitionBy(*keys).orderBy("month"))
    return (
        df.withColumn(
            "_reach", F.coalesce(next_row_month - 1, month_index(through)) - month
        )
        .withColumn("months_stale", F.explode(F.sequence(F.lit(0), "_reach")))
        .withColumn("month", F.add_months("month", "months_stale"))
        .drop("_reach")
    )


def month_island_id(keys: Sequence[str]) -> Column:
    """Return a gaps-and-islands id that identifies each run of consecutive months within a key."""
    return month_index("month") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("month")
    )
