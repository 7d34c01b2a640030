"""Streaming jobs that consume provider responses and the audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from troylake.operators.joins import lookup_join
from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import (
    DATE,
    FAILED,
    INT,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    FeedKind,
    build_schema,
)
from troylake.sources.replies import (
    REQUEST_KEY,
    validate_responses,
    get_latest_successful_fetches,
    build_outcomes_from_validated,
    build_snapshot_rows,
)
from troylake.storage.batches import BatchPartitionedTable
from troylake.storage.tables import KeyedTable
from troylake.streaming.job import StreamJob, merge_idempotently, make_sum_combiner


class SnapshotIngestJob(StreamJob):
    """Updates source snapshots from provider responses, which may arrive out of order.

    A late response can invalidate a success: an empty first attempt fails a fetch whose second
    attempt has already been ingested. Each call's validation result is therefore kept in a small
    table, bucketed by source, which every batch uses to re-evaluate its sources. A snapshot is
    replaced only if the source's latest successful response has changed, and only the batch
    containing that response is read.

    A source with no remaining successful fetch reverts to its rows in ``baseline_df``, which must
    not change for the lifetime of the job. Redelivered responses are deduplicated, keeping the
    first copy.
    """

    _VERDICT = build_schema(
        batch_id=LONG, error_message=TEXT, defect=TEXT, entry_count=INT
    )
    _CALLS = StructType(
        [*build_schema(source_id=TEXT, fetched_at=TIME, attempt=INT), *_VERDICT]
    )
    _COPY_KEY = [*REQUEST_KEY, "batch_id"]

    def __init__(
        self,
        folder: Location,
        catalog_df: DataFrame,
        baseline_df: DataFrame,
        kind: FeedKind,
    ):
        super().__init__(folder)
        self.catalog = catalog_df
        self.original = baseline_df
        self.kind = kind
        response_schema = StructType(
            [*TABLE_SCHEMAS[kind.reply_table], *build_schema(batch_id=LONG)]
        )
        self.replies = BatchPartitionedTable(
            folder / kind.reply_table, response_schema, "batch_id"
        )
        self.calls = KeyedTable(folder / "calls", self._CALLS, "source_id")
        self.snapshots = KeyedTable(
            folder / kind.table,
            TABLE_SCHEMAS[kind.table],
            "source_id",
            seed=baseline_df,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.replies.put(batch_id, batch_df.dropDuplicates(list(REQUEST_KEY)))
        validated_df = validate_responses(
            self.replies.read(only=[batch_id]), self.kind
        ).select(self._CALLS.names)
        with Scratch(self.spark) as scratch:
            new_calls_df = scratch.materialize(validated_df)
            self.calls.merge(new_calls_df, self._first_copies)
            calls_df = self.calls.read_keys(new_calls_df)
            current_df, previous_df = run_concurrently(
                self.spark,
                lambda: scratch.materialize(self._deciding(calls_df)),
                lambda: scratch.materialize(
                    self._deciding(calls_df.where(calls_df.batch_id < batch_id))
                ),
            )
            reverted_df = previous_df.join(current_df, "source_id", "left_anti")
            self._land(
                current_df.join(previous_df, self._COPY_KEY, "left_anti"), reverted_df
            )

    def _land(self, changed_df: DataFrame, reverted_df: DataFrame) -> None:
        responses_df = self.replies.read(
            only=changed_df.agg(F.collect_set("batch_id")).first()[0]
        )
        snapshot_df = build_snapshot_rows(
            responses_df, changed_df, self.kind, on=self._COPY_KEY
        )
        if not reverted_df.isEmpty():
            snapshot_df = snapshot_df.unionByName(
                lookup_join(self.original, reverted_df, ["source_id"], "left_semi")
            )
        self.snapshots.replace(
            changed_df.unionByName(reverted_df).select("source_id"), snapshot_df
        )

    def _first_copies(self, calls_df: DataFrame) -> DataFrame:
        first_result = F.min(F.struct(*self._VERDICT.names)).alias("first")
        return (
            calls_df.groupBy(*REQUEST_KEY)
            .agg(first_result)
            .select(*REQUEST_KEY, "first.*")
        )

    def _deciding(self, calls_df: DataFrame) -> DataFrame:
        """Return each source's latest successful response and the ID of the batch containing it."""
        latest_df = get_latest_successful_fetches(
            build_outcomes_from_validated(calls_df, self.catalog, self.kind)
        )
        return latest_df.join(calls_df.select(self._COPY_KEY), list(REQUEST_KEY))

    def read(self) -> DataFrame:
        return self.snapshots.read()


class ProviderHealthJob(StreamJob):
    """Counts jobs per provider and day, setting ``alert`` when the failure rate is too high."""

    _COUNTS = ("jobs", "failed_jobs", "rows_landed")
    _SCHEMA = build_schema(
        provider=TEXT, run_date=DATE, **dict.fromkeys(_COUNTS, LONG), batch_id=LONG
    )

    def __init__(
        self, folder: Location, catalog_df: DataFrame, max_failure_rate: float = 0.25
    ):
        super().__init__(folder)
        self.providers = catalog_df.select("source_id", "provider")
        self.alert_share = max_failure_rate
        self.days = KeyedTable(folder / "provider_days", self._SCHEMA, "run_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            lookup_join(batch_df, self.providers, ["source_id"], "left")
            .groupBy(
                F.coalesce("provider", F.lit("unknown")).alias("provider"),
                F.col("last_updated").cast("date").alias("run_date"),
            )
            .agg(
                F.count("*").alias("jobs"),
                F.count_if(F.col("status") == FAILED).alias("failed_jobs"),
                F.sum("row_count").alias("rows_landed"),
            )
        )
        with Scratch(self.spark) as scratch:
            updates_df = scratch.materialize(counts_df)
            sum_counts = make_sum_combiner(*self._COUNTS)
            merge_idempotently(
                self.days, updates_df, ["provider", "run_date"], batch_id, sum_counts
            )

    def read(self) -> DataFrame:
        should_alert = F.col("failed_jobs") > self.alert_share * F.col("jobs")
        return self.days.read().drop("batch_id").withColumn("alert", should_alert)
