"""Shared utilities for streaming jobs: file sources, checkpointing and idempotent merges."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.schemas import TABLE_SCHEMAS
from troylake.sources.feeds import Feeds
from troylake.storage.tables import KeyedTable

_BACKFILL_FILE_ROWS = 250_000


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def read_backfill_stream(
    feeds: Feeds, table: str, columns: Sequence[str] = ("*",), num_batches: int = 3
) -> DataFrame:
    """Replay ``columns`` of an existing table as a stream of about ``num_batches`` micro-batches.

    Micro-batches consist of whole files. A table with enough files is streamed in place; otherwise
    it is first copied into smaller files.
    """
    df = feeds.read(table)
    path = feeds.location(table)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = Scratch(feeds.spark).folder
        rows_per_file = min(math.ceil(df.count() / num_batches), _BACKFILL_FILE_ROWS)
        df.select(*columns).write.option("maxRecordsPerFile", rows_per_file).parquet(
            str(path)
        )
        df = feeds.spark.read.schema(TABLE_SCHEMAS[table]).parquet(str(path))
    files_per_batch = math.ceil(len(df.inputFiles()) / num_batches)
    return read_stream(feeds.spark, str(path), table, files_per_batch).select(*columns)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. ``process`` must
    therefore be idempotent, whether the earlier attempt finished or failed partway through.
    """

    def __init__(self, folder: Location):
        self.folder, self.spark = folder, folder.spark

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query at an interval such as ``"1 minute"``, or else with ``availableNow``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", str(self.folder / "_checkpoint"))
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored output."""
        self.start(*streams).awaitTermination()
        return self.read()


def merge_idempotently(
    table: KeyedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    combine: Callable[[GroupedData], DataFrame],
) -> None:
    """Merge a batch's ``updates_df`` (one row per key) into running aggregates exactly once.

    Replaying a batch would double-count sums, so stored rows record the last ``batch_id`` applied,
    and updates are skipped for keys that already have this one. ``updates_df`` is read twice, so it
    should be materialized first.
    """

    def resolve(df: DataFrame) -> DataFrame:
        last_batch_id = F.coalesce(
            F.max("batch_id").over(Window.partitionBy(*keys)), F.lit(-1)
        )
        should_include = F.col("batch_id").isNotNull() | (last_batch_id != batch_id)
        included_df = df.withColumn("counts", should_include).where("counts")
        return combine(included_df.groupBy(*keys)).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )

    table.merge(updates_df.withColumn("batch_id", F.lit(None).cast("long")), resolve)


def make_sum_combiner(*columns: str) -> Callable[[GroupedData], DataFrame]:
    """Return a ``combine`` function for ``merge_idempotently`` that sums ``columns``."""
    return lambda grouped: grouped.agg(*(F.sum(name).alias(name) for name in columns))
