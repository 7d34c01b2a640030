"""Test the full refresh, the daily tasks and the incremental marts."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.tables import (
    make_log_entry,
    month,
    make_observation,
    make_quote,
    make_response,
    make_example_tables,
)
from troylake.jobs import build, refresh
from troylake.jobs.mart_tables import MARTS
from troylake.operators.checks import ChecksFailedError
from troylake.plans import staging
from troylake.queries.registry import plain_sql
from troylake.schemas import MissingTableError
from troylake.sources.feeds import Feeds
from troylake.storage.audit import AuditLog
from troylake.storage.lease import LeaseHeldError, exclusive_run
from troylake.storage.warehouse import Warehouse

LANDING_TABLES = ("daily_quotes", "macro_observations")


@pytest.fixture
def tables():
    """Return the example tables plus pending quote and series fetches and one failed fetch."""
    return make_example_tables() | {
        "quote_responses": [
            make_response("price", [(month(n), 1500.0 + n * n) for n in range(6)]),
            make_response("etf", error="503"),
        ],
        "series_responses": [
            make_response("fx", [(month(n), 1 + n / 10) for n in range(6)])
        ],
        "ingestion_log": [make_log_entry("price", "2026-01-01")],
    }


def read_stored_rows(warehouse):
    """Return the sorted rows of each landing snapshot and mart."""
    landing_dfs = [warehouse.landing.table(name) for name in LANDING_TABLES]
    return [
        to_sorted_rows(df)
        for df in (*landing_dfs, *(warehouse.models.table(m.name) for m in MARTS))
    ]


def read_audit_rows(warehouse):
    return to_sorted_rows(AuditLog(warehouse.landing).read())


def reopen_warehouse(warehouse):
    """Reopen the warehouse directory with an empty catalog to simulate a new session."""
    return Warehouse.scratch(warehouse.spark, str(warehouse.root))


def test_full_refresh_is_idempotent_except_for_audit_log(feeds_of, tables, warehouse):
    feeds = feeds_of(**tables)
    report = to_sorted_rows(refresh.full_refresh(warehouse, feeds, strict=True))
    initial_rows = read_stored_rows(warehouse)
    assert (len(report), len(read_audit_rows(warehouse))) == (38, 1 + 3)

    assert to_sorted_rows(refresh.full_refresh(warehouse, feeds)) == report
    assert read_stored_rows(warehouse) == initial_rows
    assert len(read_audit_rows(warehouse)) == 1 + 3 + 3


def test_strict_refresh_raises_on_failed_check_but_keeps_models(
    feeds_of, tables, warehouse
):
    tables["daily_quotes"].append(make_quote("etf", None, 1.0))
    with pytest.raises(
        ChecksFailedError, match="stage_etf_activity.flow_date not_null"
    ):
        refresh.full_refresh(warehouse, feeds_of(**tables), strict=True)
    assert warehouse.models.table("valuation_index").count() == 4
    assert warehouse.models.table("quality_report").where("NOT passed").count() == 1


def test_published_views_match_staging_models(spark, messy_folder, warehouse):
    feeds = Feeds(spark, messy_folder)
    build.register_sources(warehouse, feeds)
    build.publish_staging(warehouse)
    for name in staging.MODELS:
        assert (
            spark.catalog.getTable(warehouse.models.qualified(name)).tableType == "VIEW"
        )
        columns = spark.sql(f"DESCRIBE {warehouse.models.qualified(name)}").collect()
        assert all(column.comment for column in columns)
        assert_same_rows(
            warehouse.models.table(name), staging.build_staging_model(name, feeds.read)
        )
    quarters_df = warehouse.models.table("stage_demand_estimate").select(
        "source_id", "quarter_date"
    )
    assert_matches_sql(quarters_df, messy_folder, plain_sql("priced_quarters"))


def test_marts_have_column_comments_and_rebuild_removes_stale_rows(
    spark, feeds_of, warehouse
):
    build.build_models(warehouse, feeds_of(**make_example_tables()))
    for mart in MARTS:
        columns = spark.catalog.listColumns(warehouse.models.qualified(mart.name))
        assert [column.name for column in columns if not column.description] == [
            "bucket"
        ]
        partition_cols = [column.name for column in columns if column.isPartition]
        assert partition_cols[1:] == (
            ["month"] if mart.name == "market_summary" else []
        )

    build.build_models(warehouse, feeds_of())
    assert [row.row_count for row in build.model_inventory(warehouse).collect()] == [
        0
    ] * 15


def test_build_raises_on_missing_required_table(spark, warehouse, tmp_path):
    with pytest.raises(MissingTableError, match="feed_catalog"):
        build.build_models(warehouse, Feeds(spark, tmp_path))


def test_run_resumed_after_crash_in_every_task_matches_uninterrupted_run(
    spark, feeds_of, tables, warehouse, monkeypatch
):
    feeds = feeds_of(**tables)
    baseline_warehouse = Warehouse.scratch(spark)
    refresh.DailyRun(baseline_warehouse, feeds, "day-1").run()

    def simulate_crash(*_):
        raise KeyboardInterrupt

    for task_index, task in enumerate(refresh.TASKS):
        # Worst case: crash after the task's writes but before its completion is recorded.
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(refresh.DailyRun, "_record", simulate_crash)
            refresh.DailyRun(reopen_warehouse(warehouse), feeds, "day-1").run()
        warehouse = reopen_warehouse(warehouse)
        statuses = refresh.DailyRun(warehouse, feeds, "day-1").run([task])
        assert statuses == dict.fromkeys(refresh.TASKS[: task_index + 1], "SUCCESS")

    assert read_stored_rows(warehouse) == read_stored_rows(baseline_warehouse)
    assert read_audit_rows(warehouse) == read_audit_rows(baseline_warehouse)
    rerun = refresh.DailyRun(warehouse, feeds, "day-1")
    rerun.run()
    assert len(rerun.journal.records()) == len(refresh.TASKS)


def test_ingest_after_build_invalidates_build_task(feeds_of, tables, warehouse):
    run = refresh.DailyRun(warehouse, feeds_of(**tables), "day-1")
    run.run(["build_models"])
    assert run.run(["ingest_quotes"]) == {"ingest_quotes": "SUCCESS"}


def test_failing_task_is_retried_once_then_stops_run(feeds_of, warehouse):
    class UnreachableProvider:
        def replies(self, *request):
            raise ConnectionError("no route")

    retry_delays = []
    run = refresh.DailyRun(
        warehouse, feeds_of(), "day-1", UnreachableProvider(), sleep=retry_delays.append
    )
    assert run.run() == {"ingest_series": "FAILED"}
    errors = [record["error"] for record in run.journal.records()]
    assert errors == ["ConnectionError: no route"] * 2
    assert retry_delays == [300]


def test_failed_checks_fail_last_task_but_keep_marts(feeds_of, tables, warehouse):
    tables["macro_observations"].append(make_observation("reserves", month(0), -1.0))
    run = refresh.DailyRun(warehouse, feeds_of(**tables), "day-1", retry_seconds=0)
    assert run.run() == dict(zip(refresh.TASKS, ["SUCCESS"] * 3 + ["FAILED"]))
    assert warehouse.models.table("valuation_index").count() == 4


def test_lease_prevents_concurrent_runs(feeds_of, warehouse):
    with exclusive_run(warehouse.root):
        with pytest.raises(LeaseHeldError):
            refresh.DailyRun(warehouse, feeds_of(), "day-2").run()
        with pytest.raises(LeaseHeldError):
            refresh.full_refresh(warehouse, feeds_of())


def test_model_catalog_describes_every_published_column(feeds_of, warehouse):
    build.build_models(warehouse, feeds_of(**make_example_tables()))
    catalog_rows = to_sorted_rows(build.model_catalog(warehouse))
    assert to_sorted_rows(build.model_catalog(warehouse)) == catalog_rows
    columns = {row[:2]: row[2:] for row in catalog_rows}
    assert len(columns) == len(catalog_rows) == 75
    assert all(
        len(description) > len(name) for _, name, *_, description, _, _ in catalog_rows
    )
    assert columns["stage_prices", "price_usd_per_oz"] == (
        *("staging", "view", 9, "double", "Closing price in USD per troy ounce."),
        *(["accepted_range"], ["daily_quotes", "feed_catalog"]),
    )
    assert columns["market_summary", "month"] == (
        *("mart", "table", 7, "date", "First day of the calendar month."),
        *(
            ["not_null", "unique"],
            ["daily_quotes", "feed_catalog", "macro_observations"],
        ),
    )
