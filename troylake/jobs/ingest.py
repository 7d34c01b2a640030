"""Fetch sources, replace their landed snapshots and record every fetch in the audit log."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import FAILED, FEED_KINDS, TABLE_SCHEMAS, FeedKind
from troylake.sources.feeds import Feeds
from troylake.sources.providers import Provider
from troylake.sources.replies import (
    RetryPolicy,
    build_fetch_outcomes,
    get_latest_successful_fetches,
    build_snapshot_rows,
)
from troylake.storage.audit import AuditLog
from troylake.storage.tables import KeyedTable
from troylake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_snapshot_table(base_dir: Location, feeds: Feeds, kind: FeedKind) -> KeyedTable:
    """Return the snapshot table for ``kind``, keyed by source and seeded from the feed, if any."""
    seed_df = feeds.read_if_present(kind.table)
    return KeyedTable(
        base_dir / kind.table, TABLE_SCHEMAS[kind.table], "source_id", seed=seed_df
    )


def ingest(
    warehouse: Warehouse,
    feeds: Feeds,
    provider: Provider,
    kind: FeedKind,
    retries: RetryPolicy = RetryPolicy(),
    load_id: str | None = None,
) -> KeyedTable:
    """Refresh the warehouse's snapshot table for ``kind`` from ``provider`` and return it."""
    table = get_snapshot_table(warehouse.landing.folder, feeds, kind)
    publish = partial(warehouse.landing.publish, kind.table, table)
    audit_log = AuditLog(warehouse.landing)
    with Scratch(warehouse.spark) as scratch:
        refresh_snapshots(
            table,
            feeds.catalog,
            provider,
            kind,
            audit_log,
            publish,
            scratch,
            retries,
            load_id,
        )
    return table


def ingest_all(
    warehouse: Warehouse,
    feeds: Feeds,
    provider: Provider,
    retries: RetryPolicy = RetryPolicy(),
) -> None:
    """Refresh the series and quote snapshots concurrently."""
    tasks = [
        partial(ingest, warehouse, feeds, provider, kind, retries)
        for kind in FEED_KINDS
    ]
    run_concurrently(warehouse.spark, *tasks)


def refresh_snapshots(
    table: KeyedTable,
    catalog_df: DataFrame,
    provider: Provider,
    kind: FeedKind,
    audit_log: AuditLog,
    publish: Callable[[], object],
    scratch: Scratch,
    retries: RetryPolicy = RetryPolicy(),
    load_id: str | None = None,
) -> DataFrame:
    """Replace each successfully fetched source's snapshot, call ``publish`` and log the outcomes.

    Providers return full histories, so replacing a snapshot also picks up late-arriving and revised
    values. Other sources keep their existing rows. Successes are logged only after publishing; if
    the write or publish fails, they are logged as failures and the error is re-raised. Runs that
    share a ``load_id`` produce a single set of audit rows. Returns the fetch outcomes, which are
    materialized in ``scratch``.
    """
    load_id = load_id or f"{kind.name}-{uuid.uuid4().hex}"
    replies_df = provider.replies(kind, catalog_df, scratch, retries)
    outcomes_df = scratch.materialize(
        build_fetch_outcomes(replies_df, catalog_df, kind, retries)
    )
    latest_fetches_df = get_latest_successful_fetches(outcomes_df)
    try:
        table.replace(
            latest_fetches_df.select("source_id"),
            build_snapshot_rows(replies_df, latest_fetches_df, kind),
        )
        publish()
    except Exception as error:
        audit_log.append(_mark_load_failed(outcomes_df, error), load_id)
        raise
    audit_log.append(outcomes_df, load_id)
    _log_fetch_summary(outcomes_df, load_id)
    return outcomes_df


def _log_fetch_summary(outcomes_df: DataFrame, load_id: str) -> None:
    agg_exprs = F.count("*"), F.count("error_message"), F.max("error_message")
    fetch_count, failure_count, sample_error = outcomes_df.agg(*agg_exprs).first()
    if failure_count:
        message = "%s: %d of %d fetches failed, for instance with %.200r"
        logger.warning(message, load_id, failure_count, fetch_count, sample_error)
    else:
        logger.info("%s: all %d fetches succeeded", load_id, fetch_count)


def _mark_load_failed(outcomes_df: DataFrame, error: Exception) -> DataFrame:
    reason = (
        f"Not landed: {type(error).__name__}: " + str(error).strip().partition("\n")[0]
    )
    return outcomes_df.withColumns(
        {
            "status": F.lit(FAILED),
            "row_count": F.lit(0),
            "error_message": F.coalesce("error_message", F.lit(reason)),
        }
    )
