"""Spark helpers for text operators: small Arrow batches and materialization to shared storage."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troylake.llm.arrays import lengths_to_offsets, run_start_mask, run_offsets
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import (
    set_conf_if_unset,
    setting,
    register_pickle_by_value,
)
from troylake.runtime.sizing import repartition_small_scan

Columns = Mapping[str, Any]

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# NumPy temporaries are many times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 2**18


class Workspace(Scratch):
    """Scratch space for corpus-sized intermediate results.

    Each result is written compressed and its shuffle files are cleaned up immediately, so a job
    needs enough disk for its largest step rather than for all steps combined.
    """

    def materialize(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        with (
            setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
            setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
        ):
            return super().materialize(df)


def persist_result(df: DataFrame) -> DataFrame:
    """Materialize a result that must outlive the workspace it was computed in."""
    return Workspace(df.sparkSession).materialize(df)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores if it has fewer input files than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_small_scan(df) if len(df.inputFiles()) < n_cores else df


def prepare_python_tasks(spark: SparkSession) -> None:
    """Enable pickling by value for workers, and cap the Arrow batch size unless already set."""
    register_pickle_by_value()
    set_conf_if_unset(spark, _ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    columns = [column.combine_chunks() for column in table.columns]
    return pa.record_batch(columns, schema=table.schema)


def slice_batch(
    batch: pa.RecordBatch, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``size`` bytes of non-null ``text``."""
    starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    bounds = run_offsets(run_start_mask(starts // size))
    return (batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:]))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    prepare_python_tasks(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``size`` bytes of ``text``, which must be non-null."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (func(chunk) for batch in batches for chunk in slice_batch(batch, size))

    return map_partitions(df, process_slices, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int,
) -> DataFrame:
    """Group by an integer ``key`` and apply ``func`` to whole groups, about ``size`` rows per call.

    Unlike ``applyInArrow``, this batches many small groups into one call. The caller is
    responsible for bounding the size of each group.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
            bounds = group_starts[run_start_mask(group_starts // size)]
            yield from (
                func(batch.slice(start, end - start))
                for start, end in zip(bounds, bounds[1:])
            )
            pending = [batch.slice(bounds[-1])]
        yield from map(func, pending)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )
