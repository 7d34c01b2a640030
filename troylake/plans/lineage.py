"""Ingestion monitoring reports: run history, failures, freshness and row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.dates import hours_between
from troylake.operators.joins import lookup_join, union_all
from troylake.operators.series import get_latest_version
from troylake.operators.slices import RangeSlices
from troylake.runtime.scratch import Scratch, materialize_for_join
from troylake.schemas import FAILED, SUCCESS, FeedKind

STALE_AFTER_HOURS = 24


def history(log: DataFrame) -> DataFrame:
    """Add ``history_rank`` to the log, with 1 for the latest rows. Equal timestamps share a rank."""
    return RangeSlices(log, [], ["last_updated"]).with_descending_rank("history_rank")


def get_failed_jobs(log: DataFrame) -> DataFrame:
    """Return the log rows for failed fetches."""
    return log.where(F.col("status") == FAILED)


def health(log: DataFrame) -> DataFrame:
    """Count jobs and failures per source, plus a grand total row with a null ``source_id``.

    Counts cover the full history, so a later success doesn't clear a failure.
    """
    by_source = log.groupBy("source_id").agg(
        F.count("*").alias("jobs"),
        F.count_if(F.col("status") == FAILED).alias("failed_jobs"),
    )
    overall = by_source.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("jobs", "failed_jobs")
        )
    )
    return by_source.unionByName(overall, allowMissingColumns=True).withColumn(
        "healthy", F.col("failed_jobs") == 0
    )


def compute_source_freshness(
    catalog: DataFrame,
    log: DataFrame,
    stale_after_hours: float = STALE_AFTER_HOURS,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute the age of each configured source's last success and its failure count since then.

    Age is relative to the latest timestamp in the log rather than wall-clock time, so the report
    is reproducible.
    """
    run_time = F.col("last_updated")
    last_success = F.col("last_success_at")
    latest_runs = materialize_for_join(
        log.groupBy("source_id").agg(
            F.max(run_time).alias("last_run_at"),
            F.max(F.when(F.col("status") == SUCCESS, run_time)).alias(
                "last_success_at"
            ),
        ),
        scratch,
    )
    failure_counts = (
        lookup_join(get_failed_jobs(log), latest_runs, ["source_id"])
        .where(last_success.isNull() | (run_time > last_success))
        .groupBy("source_id")
        .count()
    )
    as_of = latest_runs.agg(F.max("last_run_at")).scalar()
    return (
        catalog.join(latest_runs, "source_id", "left")
        .join(failure_counts, "source_id", "left")
        .select(
            "source_id",
            "last_run_at",
            last_success,
            F.coalesce("count", F.lit(0)).alias("failures_since"),
            hours_between(last_success, as_of).alias("age_hours"),
        )
        .withColumn(
            "stale", F.coalesce(F.col("age_hours") > stale_after_hours, F.lit(True))
        )
    )


def find_outages(log: DataFrame) -> DataFrame:
    """Find each source's streaks of consecutive failed runs and their recovery times.

    A run is the set of a source's log rows with the same timestamp, and it fails only if all of
    them failed. Failed runs belong to the same outage when they share the next successful run.
    """
    runs = log.groupBy("source_id", "last_updated").agg(
        F.bool_and(F.col("status") == FAILED).alias("failed")
    )
    success_time = F.when(~F.col("failed"), F.col("last_updated"))
    return (
        RangeSlices(log, ["source_id"], ["last_updated"])
        .with_running(runs, "recovered_at", F.min, success_time, later=True)
        .where("failed")
        .groupBy("source_id", "recovered_at")
        .agg(
            F.min("last_updated").alias("started_at"),
            F.max("last_updated").alias("last_failed_at"),
            F.count("*").alias("failed_runs"),
        )
        .select(
            "source_id", "started_at", "last_failed_at", "failed_runs", "recovered_at"
        )
    )


def reconcile_row_counts(
    log: DataFrame, landed_tables: Mapping[FeedKind, DataFrame]
) -> DataFrame:
    """Compare the row count logged by each source's last success with its landed row count."""
    latest_successes = get_latest_version(
        log.where(F.col("status") == SUCCESS),
        ["source_id"],
        ["last_updated", "row_count"],
    )
    landed_rows = union_all(df.select("source_id") for df in landed_tables.values())
    difference = F.col("row_difference")
    match_status = (
        F.when(difference == 0, "match")
        .when(difference > 0, "more_held")
        .when(difference < 0, "fewer_held")
        .otherwise("unlogged")
    )
    return (
        latest_successes.join(
            landed_rows.groupBy("source_id").count(), "source_id", "full"
        )
        .select(
            "source_id",
            F.col("row_count").alias("logged_rows"),
            F.coalesce("count", F.lit(0)).alias("held_rows"),
        )
        .withColumn("row_difference", F.col("held_rows") - F.col("logged_rows"))
        .withColumn("verdict", match_status)
    )


def summarize_snapshots(landed_tables: Mapping[FeedKind, DataFrame]) -> DataFrame:
    """Return the row count, non-null value count and date range of each landed source."""
    return union_all(
        df.groupBy(F.lit(kind.table).alias("table_name"), "source_id").agg(
            F.count("*").alias("row_count"),
            F.count(kind.value).alias("valued_rows"),
            F.min(kind.date).alias("first_date"),
            F.max(kind.date).alias("last_date"),
        )
        for kind, df in landed_tables.items()
    )
