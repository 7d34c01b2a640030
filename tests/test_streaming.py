"""Tests that streaming jobs match batch results regardless of micro-batching and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql
from tests.tables import (
    to_arrow_table,
    to_date,
    make_observation,
    make_quote,
    make_response,
    source,
    make_example_tables,
)
from troylake.dashboard import Dashboard
from troylake.jobs import build
from troylake.jobs.incremental import MartSet
from troylake.jobs.mart_tables import MARTS, VALUATION_INDEX
from troylake.queries.dashboard import kpi_snapshot
from troylake.queries.registry import plain_sql
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import QUOTES, SERIES
from troylake.sources.feeds import Feeds
from troylake.storage.batches import BatchPartitionedTable
from troylake.storage.warehouse import Warehouse
from troylake.streaming.ingestion import ProviderHealthJob, SnapshotIngestJob
from troylake.streaming.job import read_backfill_stream, read_stream
from troylake.streaming.quotes import (
    DailyClosesJob,
    MonthlyPricesJob,
    PriceTilesJob,
    QuoteLandingJob,
)
from troylake.streaming.valuation import LiveValuationJob


def make_valuation_mart_set(root, feeds) -> MartSet:
    models = Warehouse.scratch(feeds.spark, str(root)).models
    return MartSet(models, feeds.catalog, kept=[VALUATION_INDEX])


JOBS = {
    "stream_quote_landing": (
        lambda root, feeds: QuoteLandingJob(root, feeds.catalog),
        [QUOTES.table],
    ),
    "stream_daily_closes": (
        lambda root, feeds: DailyClosesJob(root, 2),
        [QUOTES.table],
    ),
    "stream_monthly_prices": (
        lambda root, feeds: MonthlyPricesJob(root, feeds.catalog, 2),
        [QUOTES.table],
    ),
    "stream_price_kpi": (
        lambda root, feeds: PriceTilesJob(root, feeds.catalog, 2),
        [QUOTES.table],
    ),
    "stream_ingestion_health": (
        lambda root, feeds: ProviderHealthJob(root, feeds.catalog),
        ["ingestion_log"],
    ),
    "stream_series_ingest": (
        lambda root, feeds: SnapshotIngestJob(
            root, feeds.catalog, feeds.observations, SERIES
        ),
        [SERIES.reply_table],
    ),
    "stream_valuation_refresh": (
        lambda root, feeds: LiveValuationJob(
            root, make_valuation_mart_set(root, feeds)
        ),
        [QUOTES.table, SERIES.table],
    ),
}


def write_input_file(input_dir: Path, table: str, *rows: dict) -> None:
    pq.write_table(
        to_arrow_table(table, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_after_failure_between_write_and_commit(
    spark, messy_folder, warehouse, name
):
    feeds, (make_job, tables) = Feeds(spark, messy_folder), JOBS[name]
    streams = [
        read_stream(spark, str(feeds.location(table)), table, 1) for table in tables
    ]

    failing_job = make_job(warehouse.root, feeds)
    original_process = failing_job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before the commit")

    failing_job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        failing_job.catch_up(*streams)

    expected = run_sql(messy_folder, plain_sql(name))
    result_df = make_job(warehouse.root, feeds).catch_up(*streams)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_late_response_can_revert_successful_load_but_duplicate_cannot(
    spark, feeds_of, warehouse, tmp_path
):
    feeds = feeds_of(
        feed_catalog=[source("fx", "fx")],
        macro_observations=[make_observation("fx", "2019-01-01", 9.0)],
    )
    job = SnapshotIngestJob(warehouse.root, feeds.catalog, feeds.observations, SERIES)

    def ingest_and_get_values(*responses):
        write_input_file(tmp_path, SERIES.reply_table, *responses)
        result_df = job.catch_up(read_stream(spark, str(tmp_path), SERIES.reply_table))
        return [row.obs_value for row in result_df.collect()]

    second_attempt = make_response("fx", [("2020-01", 2.0)], attempt=2)
    assert ingest_and_get_values(second_attempt, second_attempt) == [2.0]
    assert ingest_and_get_values(make_response("fx", [], attempt=2)) == [2.0]
    assert ingest_and_get_values(make_response("fx", [], attempt=1)) == [9.0]
    assert ingest_and_get_values(
        make_response("fx", [("2020-01", 1.0)], at="2026-01-01")
    ) == [1.0]


def test_replaying_batch_after_catalog_change_does_not_duplicate_rows(
    feeds_of, warehouse
):
    batch_df = feeds_of(daily_quotes=[make_quote("AU", "2020-01-01", 1.0)]).quotes
    for catalog_entries, expected_reason in (
        ([], "unknown_source"),
        ([source("AU")], None),
    ):
        job = QuoteLandingJob(
            warehouse.root, feeds_of(feed_catalog=catalog_entries).catalog
        )
        job.process(batch_df, 0)
        assert [row.reject_reason for row in job.read().collect()] == [expected_reason]


def test_starting_jobs_concurrently_preserves_session_config(strained, tmp_path):
    def run_job():
        stream = read_stream(strained, str(tmp_path), QUOTES.table)
        DailyClosesJob(Scratch(strained).folder).catch_up(stream)

    conf_before = strained.conf.getAll
    run_concurrently(strained, *[run_job] * 4)
    assert strained.conf.getAll == conf_before


def test_price_tile_orders_by_event_time_not_arrival_time(
    spark, feeds_of, warehouse, tmp_path
):
    job = PriceTilesJob(
        warehouse.root, feeds_of(feed_catalog=[source("AU")]).catalog, buckets=2
    )

    def ingest_and_get_tile(quote_date, close_price):
        write_input_file(
            tmp_path, QUOTES.table, make_quote("AU", quote_date, close_price)
        )
        return job.catch_up(read_stream(spark, str(tmp_path), QUOTES.table)).first()[1:]

    assert ingest_and_get_tile("2020-01-09", 110.0) == (
        to_date("2020-01-09"),
        110.0,
        110.0,
        0.0,
    )
    assert ingest_and_get_tile("2020-01-05", 100.0) == (
        to_date("2020-01-09"),
        110.0,
        100.0,
        10.0,
    )
    assert ingest_and_get_tile("1980-01-01", 5.0) == (
        to_date("2020-01-09"),
        110.0,
        100.0,
        10.0,
    )


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, warehouse, tmp_path
):
    job = DailyClosesJob(warehouse.root, buckets=2)
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    query = job.start(
        read_stream(spark, str(input_dir), QUOTES.table), every="100 milliseconds"
    )
    try:
        for close_price, ingested_at in ((2.0, "2025-01-01"), (1.0, "2026-01-01")):
            arrow_table = to_arrow_table(
                QUOTES.table, [make_quote("AU", "2020-01-01", close_price, ingested_at)]
            )
            pq.write_table(arrow_table, tmp_path / "draft")
            (tmp_path / "draft").rename(input_dir / f"{ingested_at}.parquet")
            # The first call may return after a trigger that listed files just before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [row.close_price for row in job.read().collect()] == [close_price]
    finally:
        query.stop()


MANY_SOURCE_IDS = [f"source {number}" for number in range(40)]


@pytest.mark.parametrize("name", ["stream_daily_closes", "stream_monthly_prices"])
def test_new_quote_rewrites_one_bucket_in_its_year_partition(
    feeds_of, warehouse, buckets_read, name
):
    history = [
        make_quote(source_id, f"{year}-01-01", 1.0)
        for source_id in MANY_SOURCE_IDS
        for year in (2018, 2019, 2020)
    ]
    feeds = feeds_of(feed_catalog=[*map(source, MANY_SOURCE_IDS)], daily_quotes=history)
    job = JOBS[name][0](warehouse.root, feeds)
    job.process(feeds.quotes, 0)
    files_before = set(job.read().inputFiles())
    buckets_read.clear()
    job.process(
        feeds_of(
            daily_quotes=[make_quote(MANY_SOURCE_IDS[0], "2020-06-01", 2.0)]
        ).quotes,
        1,
    )
    assert [len(buckets) for buckets in buckets_read.values()] == [1]
    assert (len(files_before), len(files_before - set(job.read().inputFiles()))) == (
        6,
        1,
    )
    assert job.read().count() == len(history) + 1


def test_new_response_does_not_read_earlier_batches_or_original_table(
    feeds_of, warehouse, bucketed, buckets_read, monkeypatch
):
    def make_responses_df(source_ids, **kwargs):
        responses = [
            make_response(source_id, [("2020-01", 1.0)], **kwargs)
            for source_id in source_ids
        ]
        return feeds_of(series_responses=responses).read(SERIES.reply_table)

    def spy_read(table, only):
        batches_read.update(only)
        return original_read(table, only)

    feeds = feeds_of(
        feed_catalog=[source(source_id, "fx") for source_id in MANY_SOURCE_IDS]
    )
    job = SnapshotIngestJob(warehouse.root, feeds.catalog, feeds.observations, SERIES)
    job.process(make_responses_df(MANY_SOURCE_IDS), 0)
    batches_read, original_read, job.original = set(), BatchPartitionedTable.read, None
    monkeypatch.setattr(BatchPartitionedTable, "read", spy_read)
    buckets_read.clear()
    job.process(make_responses_df(MANY_SOURCE_IDS[:1], at="2026-05-01"), 1)
    assert (batches_read, [len(buckets) for buckets in buckets_read.values()]) == (
        {1},
        [1, 1],
    )
    assert sorted(row.ingested_at.month for row in job.read().collect()) == [4] * 39 + [
        5
    ]


def test_streamed_quote_updates_dashboard_reading_only_affected_buckets(
    spark, feeds_of, folder_of, warehouse, bucketed, buckets_read
):
    tables = make_example_tables()
    late_quote = make_quote("price", "2020-02-20", 1400.0)
    tables["feed_catalog"] += map(source, MANY_SOURCE_IDS)
    tables["daily_quotes"] += [
        make_quote(source_id, "2020-01-01", 1.0) for source_id in MANY_SOURCE_IDS
    ]
    feeds = feeds_of(**tables)
    new_feeds = feeds_of(daily_quotes=[late_quote])
    build.build_models(warehouse, feeds)
    job = LiveValuationJob(
        warehouse.root / "stream", build.get_published_marts(warehouse, feeds)
    )
    buckets_read.clear()
    job.process(job.prepare(new_feeds.quotes, new_feeds.observations), 0)
    assert len(buckets_read["quotes"]) <= 4
    assert [len(buckets_read[mart.name]) for mart in MARTS] == [1] * 5

    tables["daily_quotes"].append(late_quote)
    actual_df = Dashboard(warehouse, feeds).kpis()
    expected_df = kpi_snapshot(spark, folder_of(**tables))
    assert_same_rows(actual_df, expected_df)


def test_backfill_splits_single_file_table_into_multiple_batches(
    spark, feeds_of, warehouse
):
    quotes = [make_quote("AU", "2020-01-01", 1.0)] * 10
    feeds = feeds_of(feed_catalog=[source("AU")], daily_quotes=quotes)
    job = QuoteLandingJob(warehouse.root, feeds.catalog)
    assert job.catch_up(read_backfill_stream(feeds, QUOTES.table)).count() == 10
    assert job.accepted.batches() == ["0", "1", "2"]
