"""Two-tier ingestion: write snapshots to a data lake, then load the warehouse tables from it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.jobs.ingest import refresh_snapshots, get_snapshot_table
from troylake.operators.joins import union_all
from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import FEED_KINDS, FeedKind
from troylake.sources.feeds import Feeds
from troylake.sources.providers import Provider
from troylake.sources.replies import RetryPolicy
from troylake.storage.audit import AuditLog
from troylake.storage.warehouse import Warehouse


class LakeLoader:
    """Keeps the tables in ``warehouse.loaded`` in sync with the snapshots under ``lake``.

    ``lake`` is any location that Spark can write to, typically an object storage bucket.
    """

    def __init__(self, warehouse: Warehouse, feeds: Feeds, lake: str | None):
        if not lake:
            raise ValueError(
                "A lake location is required to load the warehouse from files"
            )
        self.warehouse, self.feeds = warehouse, feeds
        lake_dir = Location(warehouse.spark, str(lake))
        self.snapshots = {
            kind: get_snapshot_table(lake_dir, feeds, kind) for kind in FEED_KINDS
        }

    def load(self) -> None:
        """Overwrite the warehouse tables with the current snapshot files."""
        run_concurrently(
            self.warehouse.spark, *(partial(self._load, kind) for kind in FEED_KINDS)
        )

    def refresh(self, provider: Provider, retries: RetryPolicy = RetryPolicy()) -> None:
        """Fetch into the lake and load the tables. Successes are logged only after loading."""
        audit_log = AuditLog(self.warehouse.landing)
        catalog_df = self.feeds.catalog

        def refresh_kind(kind: FeedKind) -> None:
            table = self.snapshots[kind]
            load_table = partial(self._load, kind)
            with Scratch(self.warehouse.spark) as scratch:
                refresh_snapshots(
                    table,
                    catalog_df,
                    provider,
                    kind,
                    audit_log,
                    load_table,
                    scratch,
                    retries,
                )

        run_concurrently(
            self.warehouse.spark, *(partial(refresh_kind, kind) for kind in FEED_KINDS)
        )

    def holdings(self) -> DataFrame:
        """Return the row count, date range and latest ingestion time of each loaded source."""
        loaded_df = union_all(
            self.warehouse.loaded.table(kind.table).select(
                "source_id", F.col(kind.date).alias("day"), "ingested_at"
            )
            for kind in FEED_KINDS
        )
        return loaded_df.groupBy("source_id").agg(
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("ingested_at").alias("last_ingested_at"),
        )

    def _load(self, kind: FeedKind) -> None:
        self.warehouse.loaded.store(kind.table, self.snapshots[kind].read())


def build_load_report(
    catalog_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return each configured source's post-load ``holdings`` statistics and pre-load row count."""
    counts_before_df = before_df.select(
        "source_id", F.col("row_count").alias("rows_before")
    )
    return (
        catalog_df.select("source_id", "target_table")
        .join(counts_before_df, "source_id", "left")
        .join(
            after_df.withColumnRenamed("row_count", "rows_after"), "source_id", "left"
        )
        .fillna(0, ["rows_before", "rows_after"])
    )
