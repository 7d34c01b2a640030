"""Queries that ingest recorded provider responses and report on the audit log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from troylake.jobs import closes
from troylake.jobs.ingest import ingest, ingest_all
from troylake.jobs.lake_load import LakeLoader, build_load_report
from troylake.jobs.recovery import recover_stale_sources
from troylake.operators.joins import union_all
from troylake.plans import lineage
from troylake.runtime.scratch import Scratch, materialize
from troylake.schemas import FEED_KINDS, QUOTES, SERIES
from troylake.sources.clients import Client, public_clients
from troylake.sources.feeds import Feeds
from troylake.sources.providers import LiveProvider, Provider, RecordedProvider
from troylake.sources.replies import RetryPolicy, build_fetch_outcomes
from troylake.storage.audit import AuditLog
from troylake.storage.warehouse import Warehouse


def resilient_ingest(
    spark: SparkSession, data_dir: str, provider: Provider | None = None
) -> DataFrame:
    """Return the outcome of every quote and series fetch, with up to three attempts each."""
    feeds = Feeds(spark, data_dir)
    provider, catalog, scratch = (
        provider or RecordedProvider(feeds),
        feeds.catalog,
        Scratch(spark),
    )
    return union_all(
        build_fetch_outcomes(
            provider.replies(kind, catalog, scratch, RetryPolicy()), catalog, kind
        )
        for kind in FEED_KINDS
    ).drop("returned")


def live_provider_fetch(
    spark: SparkSession,
    data_dir: str,
    clients: Mapping[str, Client] | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch and ingest every catalog source on the executors, and return the audit log.

    ``clients`` maps ``quotes`` and ``series`` to a client each and defaults to the public clients.
    """
    warehouse = Warehouse.scratch(spark)
    provider = LiveProvider(clients or public_clients())
    ingest_all(warehouse, Feeds(spark, data_dir), provider, retries)
    return AuditLog(warehouse.landing).read()


def stale_source_recovery(
    spark: SparkSession,
    data_dir: str,
    retries: RetryPolicy = RetryPolicy(max_attempts=4, base_delay=1),
) -> DataFrame:
    """Refetch only the stale sources and report which ones recovered."""
    feeds = Feeds(spark, data_dir)
    return recover_stale_sources(
        Warehouse.scratch(spark), feeds, RecordedProvider(feeds), retries
    )


def macro_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the snapshot of each fetched series and return the stored observations."""
    feeds = Feeds(spark, data_dir)
    return ingest(
        Warehouse.scratch(spark), feeds, RecordedProvider(feeds), SERIES
    ).read()


def quote_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the snapshot of each fetched quote history and return the stored quotes."""
    feeds = Feeds(spark, data_dir)
    return ingest(
        Warehouse.scratch(spark), feeds, RecordedProvider(feeds), QUOTES
    ).read()


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the outcome of every pending fetch to the audit log and return the stored log."""
    audit_log = AuditLog(Warehouse.scratch(spark).landing)
    audit_log.start_from(Feeds(spark, data_dir).log)
    audit_log.append(resilient_ingest(spark, data_dir), load_id="pending")
    return audit_log.read()


def warehouse_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's warehouse row counts before and after a refresh via the data lake."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loader = LakeLoader(warehouse, feeds, lake=str(warehouse.root / "lake"))
    loader.load()
    counts_before = materialize(loader.holdings())
    loader.refresh(RecordedProvider(feeds))
    return build_load_report(feeds.catalog, counts_before, loader.holdings())


def quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched bars and return the stored daily closes with the resulting changes."""
    feeds = Feeds(spark, data_dir)
    table_path = Warehouse.scratch(spark).root / "daily_closes"
    table = closes.DailyCloseTable(table_path)
    table.start_from(feeds.quotes)
    table.merge_replies(feeds.read(QUOTES.reply_table), feeds.catalog)
    return table.read_with_changes()


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closes that ingesting the pending quote fetches would insert, delete or update."""
    feeds = Feeds(spark, data_dir)
    return closes.pending_revisions(
        feeds.catalog, feeds.quotes, feeds.read(QUOTES.reply_table)
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landing tables as views and return each source's row count and date range."""
    feeds = Feeds(spark, data_dir)
    return lineage.summarize_snapshots(
        {kind: feeds.view(kind.table) for kind in FEED_KINDS}
    )


def ingestion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full audit log, ranked newest first."""
    return lineage.history(Feeds(spark, data_dir).log)


def failed_ingestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log entries for failed fetches, with their error messages."""
    return lineage.get_failed_jobs(Feeds(spark, data_dir).log)


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job failures across the full audit log, per source and overall."""
    return lineage.health(Feeds(spark, data_dir).log)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured sources have had no successful fetch for more than a day."""
    feeds = Feeds(spark, data_dir)
    return lineage.compute_source_freshness(feeds.catalog, feeds.log)


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's periods of consecutive failed runs, with their recovery times."""
    return lineage.find_outages(Feeds(spark, data_dir).log)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's last logged row count with its stored row count."""
    feeds = Feeds(spark, data_dir)
    return lineage.reconcile_row_counts(feeds.log, feeds.landed)
