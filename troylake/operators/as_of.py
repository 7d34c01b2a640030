"""An as-of join that avoids sorting the left side."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import month_index
from troylake.operators.joins import lookup_join
from troylake.runtime.scratch import materialize, materialize_for_join


class AsOfHistory:
    """Indexes a history table, with one row per key and non-null date, for as-of lookups.

    The index has one row per key and month, holding the entries in effect during that month and a
    bitmask of their start days. This reduces each lookup to an equi-join and a bit count.
    """

    def __init__(self, history: DataFrame, on: Sequence[str], date: str):
        self.on = list(on)
        value_columns = [name for name in history.columns if name not in (*on, date)]
        month = month_index(date)
        next_entry_month = F.lead(month).over(Window.partitionBy(*on).orderBy(date))
        start_day = F.when(month == F.col("_month"), F.dayofmonth(date)).otherwise(0)
        self._months = materialize(
            history.withColumn("_until", F.coalesce(next_entry_month, month))
            .withColumn("_month", F.explode(F.sequence(month, "_until")))
            .groupBy(*on, "_month")
            .agg(
                F.sort_array(F.collect_list(F.struct(date, *value_columns))).alias(
                    "_entries"
                ),
                F.bit_or(_bit_mask(start_day)).alias("_start_days"),
            )
        )

    def with_horizon(self, df: DataFrame) -> DataFrame:
        """Add ``_horizon``, the last month of each key's history, which ``join`` requires.

        To avoid shuffling a large table, apply this to a small table it is already joined with.
        """
        horizons_df = self._months.groupBy(*self.on).agg(
            F.max("_month").alias("_horizon")
        )
        return lookup_join(df, materialize_for_join(horizons_df), self.on, "left")

    def join(self, df: DataFrame, date: str) -> DataFrame:
        """Left-join each row to its key's latest entry on or before ``date``, regardless of age."""
        month = month_index(date)
        day = F.when(month > F.col("_horizon"), 31).otherwise(F.dayofmonth(date))
        n_started = F.bit_count(F.col("_start_days").bitwiseAND(_bit_mask(day + 1) - 1))
        keyed_df = df.withColumn("_month", F.least("_horizon", month))
        return (
            lookup_join(keyed_df, self._months, [*self.on, "_month"], "left")
            .withColumn("_entry", F.get("_entries", n_started - 1))
            .select(*df.drop("_horizon").columns, "_entry.*")
        )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
