"""Recover from an outage by re-fetching only the stale sources."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.jobs.ingest import refresh_snapshots, get_snapshot_table
from troylake.operators.joins import lookup_join, union_all
from troylake.plans.lineage import compute_source_freshness
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import FAILED, FEED_KINDS, SUCCESS, FeedKind
from troylake.sources.feeds import Feeds
from troylake.sources.providers import Provider
from troylake.sources.replies import RetryPolicy
from troylake.storage.audit import AuditLog
from troylake.storage.warehouse import Warehouse

RECOVERED, NO_REPLY = "RECOVERED", "NO_REPLY"


def recover_stale_sources(
    warehouse: Warehouse,
    feeds: Feeds,
    provider: Provider,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Re-ingest only the sources that are stale according to the audit log.

    Writes and returns ``recovery_report``, with one row per stale source: the ``outcome``, fetch and
    call counts, backoff time in seconds, and current row counts in the snapshots and audit log.
    """
    audit_log = AuditLog(warehouse.landing)
    audit_log.start_from(feeds.read_if_present("ingestion_log"))
    snapshots = {
        kind: get_snapshot_table(warehouse.landing.folder, feeds, kind)
        for kind in FEED_KINDS
    }
    with Scratch(warehouse.spark) as scratch:
        stale_sources_df = compute_source_freshness(
            feeds.catalog, audit_log.read(), scratch=scratch
        ).where("stale")
        stale_catalog_df = scratch.materialize(
            feeds.catalog.join(stale_sources_df, "source_id", "left_semi")
        )

        def refresh_kind(kind: FeedKind) -> DataFrame:
            table = snapshots[kind]
            publish = partial(warehouse.landing.publish, kind.table, table)
            return refresh_snapshots(
                table,
                stale_catalog_df,
                provider,
                kind,
                audit_log,
                publish,
                scratch,
                retries,
            )

        outcome_dfs = run_concurrently(
            warehouse.spark, *(partial(refresh_kind, kind) for kind in FEED_KINDS)
        )
        snapshot_rows_df = union_all(
            table.read_keys(stale_catalog_df).select("source_id")
            for table in snapshots.values()
        )
        audit_rows_df = lookup_join(
            audit_log.read(), stale_catalog_df, ["source_id"], "left_semi"
        )
        report_df = (
            stale_catalog_df.select("source_id")
            .join(
                _summarize_fetch_attempts(union_all(outcome_dfs), retries),
                "source_id",
                "left",
            )
            .join(
                _count_rows_by_source(snapshot_rows_df, "rows_held"),
                "source_id",
                "left",
            )
            .join(_count_rows_by_source(audit_rows_df, "log_rows"), "source_id", "left")
        )
        return warehouse.landing.store(
            "recovery_report", report_df.fillna(NO_REPLY).fillna(0)
        )


def _summarize_fetch_attempts(
    outcomes_df: DataFrame, retries: RetryPolicy
) -> DataFrame:
    return outcomes_df.groupBy("source_id").agg(
        F.when(F.bool_or(F.col("status") == SUCCESS), RECOVERED)
        .otherwise(FAILED)
        .alias("outcome"),
        F.count("*").alias("fetch_count"),
        F.sum("attempts").alias("call_count"),
        F.sum(retries.base_delay * (F.pow(2, F.col("attempts") - 1) - 1)).alias(
            "wait_seconds"
        ),
    )


def _count_rows_by_source(df: DataFrame, output_col: str) -> DataFrame:
    return df.groupBy("source_id").agg(F.count("*").alias(output_col))
