"""Order-dependent operators for skewed groups that are too large for one task.

A window function processes each group in a single task. These operators sample the data to detect
hot keys and range-partition them into slices of similar size. Windows run per slice, and the small
amount of state needed across slice boundaries (a previous value, a row count) is carried over.
Sampling only affects load balancing, never the result.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from troylake.operators.joins import lookup_join
from troylake.runtime.scratch import materialize_for_join
from troylake.runtime.sizing import MAX_SPLITS, get_rows_per_split, get_task_count

_SAMPLES_PER_SLICE = 16
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Aggregate = Callable[[Column], Column]
# Functions that merge two partial aggregates, either of which may be null.
_MERGE_FUNCTIONS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
}


class RangeSlices:
    """Range-partition ``df`` by ``order_by`` within ``keys``, using at most ``MAX_SPLITS`` cuts.

    A cut is a sampled row that marks a slice boundary. The constructor eagerly counts and samples
    the key and ordering columns, which must not contain nulls.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self.rows = df
        self.keys = list(keys)
        self.order = list(order_by)
        self._sorted_by = [*keys, *order_by]
        self._slice_keys = [*keys, "_slice"]
        self._cut_type = ArrayType(df.select(*self._sorted_by).schema)
        self._cuts, self._hot_hashes = self._sample_cuts()

    def with_previous(self, column: str, alias: str) -> DataFrame:
        """Return the sort columns plus the lag of one of them (null in each key's first row).

        Every cut is an actual row and the last of its slice, so the first row of the next slice
        reads its lagged value directly from the cut.
        """
        df = self.rows.select(*self._sorted_by)
        duplicate_cuts = {
            cut for cut, next_cut in zip(self._cuts, self._cuts[1:]) if cut == next_cut
        }
        if not duplicate_cuts:
            return self._lag(df, column, alias)
        # Duplicate cuts indicate a group of identical rows larger than a slice. Only one of them
        # goes through the window; the rest are preceded by a duplicate, so their lag is their own value.
        cut_rows = F.inline(self._as_array(sorted(duplicate_cuts)))
        hot_rows = F.broadcast(df.sparkSession.range(1).select(cut_rows).distinct())
        deduplicated = df.join(hot_rows, self._sorted_by, "left_anti").unionByName(
            hot_rows
        )
        counts = (
            df.join(hot_rows, self._sorted_by, "left_semi")
            .groupBy(*self._sorted_by)
            .count()
        )
        duplicates = (
            _replicate_rows(counts, F.col("count") - 1)
            .drop("count")
            .withColumn(alias, F.col(column))
        )
        return self._lag(deduplicated, column, alias).unionByName(duplicates)

    def with_descending_rank(self, alias: str) -> DataFrame:
        """Add each row's descending rank within its key. Ties share a rank and leave gaps."""
        # A value too frequent for one slice always appears as a cut. Its rows all tie, so they get
        # a dedicated slice that needs no sorting and can be salted across any number of tasks.
        on_cut = F.get(self._as_array(self._cuts), "_slice") == F.struct(
            *self._sorted_by
        )
        sliced = self._place(self.rows).withColumn(
            "_slice", 2 * F.col("_slice") + F.when(on_cut, 1).otherwise(0)
        )
        slice_window = Window.partitionBy(*self._slice_keys, "_spread")
        rank = (
            F.rank().over(slice_window.orderBy(*map(F.desc, self.order))).cast("bigint")
        )
        return (
            self._with_carry(sliced, F.sum, F.lit(1), later=True)
            .withColumn("_spread", F.col("_slice") % 2 * F.spark_partition_id())
            .select(
                *self.rows.columns,
                (rank + F.coalesce("_carried", F.lit(0))).alias(alias),
            )
        )

    def with_running(
        self,
        df: DataFrame,
        alias: str,
        aggregate: Aggregate,
        value: Column,
        later: bool = False,
    ) -> DataFrame:
        """Add the running min, max or sum of ``value`` per key, excluding the current row.

        Aggregates the preceding rows, or the following rows if ``later`` is set. ``df`` may be a
        filtered or aggregated form of the sampled DataFrame and must be unique on the sort columns.
        """
        slice_agg = aggregate(value).over(
            _exclusive_window(self._slice_keys, self.order, later)
        )
        sliced = self._with_carry(self._place(df), aggregate, value, later)
        merged = _MERGE_FUNCTIONS[aggregate](F.col("_in_slice"), F.col("_carried"))
        return sliced.withColumn("_in_slice", slice_agg).select(
            *df.columns, merged.alias(alias)
        )

    def median(self, alias: str) -> DataFrame:
        """Compute the exact median of the single ordering column for each key.

        Row counts identify the slices that contain the middle rows, and only those are sorted.
        """
        (value_col,) = self.order
        sliced = self._place(self.rows)
        key_window = Window.partitionBy(*self.keys)
        size, offset = F.col("count"), F.col("_before")
        contains_median = (2 * offset <= F.col("_total")) & (
            2 * (offset + size) >= F.col("_total")
        )

        median_slices = (
            sliced.groupBy(*self._slice_keys)
            .count()
            .withColumn("_total", F.sum(size).over(key_window))
            .withColumn(
                "_before", F.sum(size).over(key_window.orderBy("_slice")) - size
            )
            .where(contains_median)
            .drop("count")
        )
        slice_window = Window.partitionBy(*self._slice_keys).orderBy(value_col)
        return (
            lookup_join(sliced, materialize_for_join(median_slices), self._slice_keys)
            .groupBy(*self._slice_keys, "_total", "_before", value_col)
            .count()
            .withColumn("_before", offset + F.sum(size).over(slice_window) - size)
            .where(contains_median)
            .groupBy(*self.keys)
            .agg(F.avg(value_col).alias(alias))
        )

    def _sample_cuts(self) -> tuple[list[str], list[int]]:
        """Return the sorted boundary rows as JSON, and the distinct hashes of their keys."""
        row_count = self.rows.count()
        num_slices = min(
            math.ceil(row_count / get_rows_per_split(self.rows.sparkSession)),
            MAX_SPLITS,
        )
        if num_slices <= 1:
            return [], []
        sample = self.rows.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
        )
        sorted_sample = F.sort_array(F.collect_list(F.struct(*self._sorted_by)))
        stride = F.ceil(F.size("sample") / num_slices).cast("int")

        def is_slice_boundary(row: Column, index: Column) -> Column:
            start = F.get("sample", index - stride)
            same_key = self._key_hash(row.getField) == self._key_hash(start.getField)
            return (index > 0) & (index % stride == 0) & same_key

        return (
            sample.agg(sorted_sample.alias("sample"))
            .select(F.filter("sample", is_slice_boundary).alias("cuts"))
            .select(
                F.transform("cuts", lambda cut: F.to_json(cut, _LOSSLESS_JSON_OPTIONS)),
                F.array_distinct(
                    F.transform("cuts", lambda cut: self._key_hash(cut.getField))
                ),
            )
            .first()
        )

    def _key_hash(self, get_field: Callable[[str], Column]) -> Column:
        return F.hash(F.lit(0), *map(get_field, self.keys))

    def _is_hot(self) -> Column:
        return self._key_hash(F.col).isin(self._hot_hashes)

    def _as_array(self, cuts: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(cuts)}]"), self._cut_type, _LOSSLESS_JSON_OPTIONS
        )

    def _place(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of cuts that sort before the row, or 0 if its key has none.

        The binary search is unrolled into one projection per step, because higher-order functions
        do not support code generation.
        """
        sort_key = F.when(self._is_hot(), F.struct(*self._sorted_by))
        sliced = df.withColumns({"_position": sort_key, "_slice": F.lit(0)})
        for power in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._as_array(self._cuts[2**power - 1 :: 2 ** (power + 1)])
            upper_half = F.when(
                F.get(midpoints, "_slice") < F.col("_position"), 1
            ).otherwise(0)
            sliced = sliced.withColumn("_slice", 2 * F.col("_slice") + upper_half)
        return sliced.drop("_position")

    def _lag(self, df: DataFrame, column: str, alias: str) -> DataFrame:
        cut_value = F.col("_cut")[column]
        for key in self.keys:
            cut_value = F.when(F.col("_cut")[key] == F.col(key), cut_value)
        slice_window = Window.partitionBy(*self._slice_keys).orderBy(*self.order)
        return (
            self._place(df)
            .withColumn("_previous", F.lag(column).over(slice_window))
            .withColumn("_cut", F.get(self._as_array(self._cuts), F.col("_slice") - 1))
            .select(*df.columns, F.coalesce("_previous", cut_value).alias(alias))
        )

    def _with_carry(
        self, sliced: DataFrame, aggregate: Aggregate, value: Column, later: bool
    ) -> DataFrame:
        """Add ``_carried``: the aggregate over the key's preceding slices, or following if ``later``.

        Only keys that span multiple slices have one, so the number of cuts bounds the broadcast size.
        """
        if not self._cuts:
            return sliced.withColumn("_carried", F.lit(None))
        running_agg = aggregate(F.col("_summary")).over(
            _exclusive_window(self.keys, ["_slice"], later)
        )
        carry_values = (
            sliced.where(self._is_hot())
            .groupBy(*self._slice_keys)
            .agg(aggregate(value).alias("_summary"))
            .select(*self._slice_keys, running_agg.alias("_carried"))
            .where(F.col("_carried").isNotNull())
        )
        return sliced.join(F.broadcast(carry_values), self._slice_keys, "left")


def _exclusive_window(
    keys: Sequence[str], order_by: Sequence[str], later: bool
) -> WindowSpec:
    """Return a window over a key's rows strictly before the current row, or after it if ``later``."""
    window = Window.partitionBy(*keys).orderBy(
        *map(F.desc if later else F.asc, order_by)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Emit each row ``num_copies`` times, distributing large counts across tasks in chunks."""
    chunk_size = F.greatest(
        F.lit(get_rows_per_split(df.sparkSession)), F.ceil(F.sqrt(num_copies))
    )
    copies_in_chunk = F.least(chunk_size, num_copies - F.col("_done"))
    return (
        df.where(num_copies > 0)
        .withColumn(
            "_done", F.explode(F.sequence(F.lit(0), num_copies - 1, chunk_size))
        )
        .repartition(get_task_count(df.sparkSession))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies_in_chunk)))
        .select(*df.columns)
    )
