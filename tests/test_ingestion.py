"""Tests for fetching, landing and audit logging, using fake providers and simulated errors."""

import json
import math
import sys
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.tables import (
    FETCHED_AT,
    LOADED,
    to_date,
    make_log_entry,
    to_datetime,
    make_observation,
    make_quote,
    make_response,
    source,
)
from troylake.jobs.closes import DailyCloseTable
from troylake.jobs.ingest import ingest, get_snapshot_table
from troylake.jobs.lake_load import LakeLoader
from troylake.jobs.recovery import recover_stale_sources
from troylake.queries.ingestion import live_provider_fetch, resilient_ingest
from troylake.runtime.files import Location
from troylake.schemas import BAR_MEASURES, QUOTES, SERIES, TABLE_SCHEMAS
from troylake.sources.clients import (
    JsonClient,
    ProviderResponse,
    dbnomics_client,
    yfinance_client,
)
from troylake.sources.providers import LiveProvider, RecordedProvider
from troylake.sources.replies import RetryPolicy
from troylake.storage.audit import AuditLog
from troylake.storage.tables import KeyedTable
from troylake.storage.warehouse import Namespace

SINGLE_ENTRY = [("2020-01", 1.0)]


@pytest.fixture
def feeds(feeds_of):
    return feeds_of(
        feed_catalog=[source(name, "fx") for name in ("fresh", "down", "not due")],
        macro_observations=[
            make_observation(name, "2019-01-01", 9.0)
            for name in ("fresh", "down", "not due", "unknown")
        ],
        series_responses=[
            make_response("fresh", [("2018-01", 5.0)], at="2026-03-31"),
            make_response(
                "fresh", [("2020-01", 1.0), ("2020-01", 1.0), (None, math.nan)]
            ),
            make_response("fresh", error="503", at="2026-04-02"),
            make_response("down", error="503"),
            make_response("unknown", SINGLE_ENTRY),
        ],
    )


REFRESHED_ROWS = [
    *[("fresh", to_date("2020-01-01"), 1.0, to_datetime(FETCHED_AT))] * 2,
    ("fresh", None, None, to_datetime(FETCHED_AT)),
    *(
        (name, to_date("2019-01-01"), 9.0, to_datetime(LOADED))
        for name in ("down", "not due", "unknown")
    ),
]


def statuses(warehouse):
    return sorted(row.status for row in AuditLog(warehouse.landing).read().collect())


def test_first_attempt_without_error_determines_fetch_status(spark, folder_of):
    attempts_by_source = {
        "third time": [
            (None, "a"),
            (SINGLE_ENTRY, "cut off"),
            (SINGLE_ENTRY * 2, None),
        ],
        "gives up": [(None, "a"), (None, "b"), (None, "c"), (SINGLE_ENTRY, None)],
        "empty": [([], None), (SINGLE_ENTRY, None)],
        "misdated": [([*SINGLE_ENTRY, ("2020-02-30", 1.0)], None)],
    }
    folder = folder_of(
        feed_catalog=[source(name) for name in attempts_by_source],
        quote_responses=[
            make_response(name, *outcome, attempt)
            for name in attempts_by_source
            for attempt, outcome in enumerate(attempts_by_source[name], 1)
        ],
    )
    assert_same_rows(
        resilient_ingest(spark, folder).drop("kind", "target_table", "last_updated"),
        [
            ("third time", 3, 2, "SUCCESS", None),
            ("gives up", 3, 0, "FAILED", "c"),
            ("empty", 1, 0, "FAILED", "No data for empty"),
            ("misdated", 1, 0, "FAILED", "Bad date for misdated"),
        ],
    )


def test_replaces_only_successful_sources_and_rerun_only_appends_to_log(
    feeds, warehouse
):
    for run_count in (1, 2):
        table = ingest(warehouse, feeds, RecordedProvider(feeds), SERIES)
        assert_same_rows(table.read(), REFRESHED_ROWS)
        assert (
            statuses(warehouse)
            == ["FAILED"] * 2 * run_count + ["SUCCESS"] * 2 * run_count
        )
    assert_same_rows(table.read_key("fresh"), REFRESHED_ROWS[:3])


def test_failed_fetches_are_logged(feeds, warehouse, caplog):
    ingest(warehouse, feeds, RecordedProvider(feeds), SERIES)
    assert "2 of 4 fetches failed, for instance with '503'" in caplog.text


def test_failed_write_keeps_old_snapshot_and_logs_no_success(
    feeds, warehouse, monkeypatch
):
    def failing_overwrite(*_):
        raise OSError("disk full")

    monkeypatch.setattr(KeyedTable, "overwrite", failing_overwrite)
    with pytest.raises(OSError, match="disk full"):
        ingest(warehouse, feeds, RecordedProvider(feeds), SERIES)
    assert_same_rows(
        AuditLog(warehouse.landing)
        .read()
        .select("status", "row_count", "error_message"),
        [("FAILED", 0, "503"), ("FAILED", 0, "Not landed: OSError: disk full")] * 2,
    )
    assert not (warehouse.landing.folder / SERIES.table).exists()


def test_live_calls_are_retried_with_backoff(feeds_of, warehouse, tmp_path):
    def append_and_read(filename, text):
        with open(tmp_path / filename, "a+") as file:
            print(text, file=file)
            file.seek(0)
            return file.read().split()

    def fake_client(provider, source_id):
        call_count = len(append_and_read(source_id, provider))
        if source_id == "down" or (source_id == "flaky" and call_count < 3):
            raise TimeoutError(f"call {call_count}")
        bars = [{"date_text": "2020-02-01 00:00:00+09:00", "close_price": math.nan}]
        return ProviderResponse([] if source_id == "empty" else bars)

    expected_calls = {"steady": 1, "flaky": 3, "down": 3, "empty": 1}
    feeds = feeds_of(
        feed_catalog=[*map(source, expected_calls), source("a series", "fx")]
    )
    provider = LiveProvider(
        {QUOTES.name: fake_client}, tasks=2, sleep=lambda s: append_and_read("waits", s)
    )
    table = ingest(warehouse, feeds, provider, QUOTES)

    assert {
        name: len(append_and_read(name, "")) for name in expected_calls
    } == expected_calls
    assert sorted(append_and_read("waits", "")) == ["2", "2", "4", "4"]
    assert_same_rows(
        table.read().select("source_id", "quote_date", "close_price"),
        [(name, to_date("2020-02-01"), None) for name in ("steady", "flaky")],
    )
    assert_same_rows(
        AuditLog(warehouse.landing)
        .read()
        .select("source_id", "row_count", "error_message"),
        [
            ("steady", 1, None),
            ("flaky", 1, None),
            ("down", 0, "TimeoutError: call 3"),
            ("empty", 0, "No data for empty"),
        ],
    )


PRICE_BAR = {"date_text": "2020-02-01"} | {
    name: n for n, name in enumerate(BAR_MEASURES, 1)
}
FLAGGED_OBSERVATION = {"date_text": "2020-01", "obs_value": 1, "obs_flag": "p"}
PROVIDER_PAYLOADS = {
    "oil": {"entries": [PRICE_BAR]},
    "fx": {"entries": [FLAGGED_OBSERVATION], "unit_label": "$"},
}


@pytest.fixture
def site(feeds_of, tmp_path):
    """Return feeds and call-counting clients for four sources, two of which have a JSON payload."""
    json_client = JsonClient(tmp_path.as_uri() + "/{source_id}")
    for name, payload in PROVIDER_PAYLOADS.items():
        (tmp_path / name).write_text(json.dumps(payload))

    def counting_client(provider, source_id):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{source_id}\n")
        return json_client(provider, source_id)

    roles = {"oil": "crude_oil", "no_oil": "crude_oil", "fx": "fx", "no_fx": "fx"}
    return SimpleNamespace(
        feeds=feeds_of(feed_catalog=[source(*entry) for entry in roles.items()]),
        clients=dict.fromkeys([QUOTES.name, SERIES.name], counting_client),
        calls=lambda: Counter((tmp_path / "calls").read_text().split()),
    )


def test_live_fetch_retries_failing_sources_up_to_max_attempts(spark, site):
    log_df = live_provider_fetch(
        spark, str(site.feeds.folder), site.clients, RetryPolicy(2, 0)
    )
    assert site.calls() == {"oil": 1, "fx": 1, "no_oil": 2, "no_fx": 2}
    assert dict(log_df.groupBy("status").count().collect()) == {
        "SUCCESS": 2,
        "FAILED": 2,
    }


def test_live_ingest_writes_all_columns_and_cleans_up_scratch_files(
    spark, site, warehouse
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    table = ingest(
        warehouse, site.feeds, LiveProvider(site.clients), QUOTES, RetryPolicy(1)
    )
    assert table.read().select(*BAR_MEASURES).collect() == [tuple(range(1, 9))]
    assert set(checkpoint_dir.iterdir()) - paths_before == {Path(str(warehouse.root))}


def test_recovery_fetches_only_stale_sources(feeds_of, warehouse):
    source_ids = ("fresh", "late", "down", "silent")
    error_responses = [
        make_response(name, error="503", attempt=n)
        for name in ("late", "down")
        for n in (1, 2, 3)
    ]
    feeds = feeds_of(
        feed_catalog=[source(name, "fx") for name in source_ids],
        macro_observations=[
            make_observation(name, "2019-01-01", 9.0) for name in source_ids[:3]
        ],
        ingestion_log=[
            make_log_entry("fresh", "2026-03-31"),
            make_log_entry("late", "2026-03-01"),
        ],
        series_responses=[
            *error_responses,
            make_response("late", SINGLE_ENTRY * 2, attempt=4),
            make_response("down", SINGLE_ENTRY, attempt=5),
            make_response("fresh", SINGLE_ENTRY),
        ],
    )
    assert_same_rows(
        recover_stale_sources(
            warehouse, feeds, RecordedProvider(feeds), RetryPolicy(4, 0.5)
        ),
        [
            ("late", "RECOVERED", 1, 4, 3.5, 2, 2),
            ("down", "FAILED", 1, 3, 1.5, 1, 1),
            ("silent", "NO_REPLY", 0, 0, 0.0, 0, 0),
        ],
    )
    values_df = warehouse.landing.table(SERIES.table).select("source_id", "obs_value")
    assert dict(values_df.collect()) == {"fresh": 9, "late": 1, "down": 9}


def test_json_client_url_encodes_source_id(tmp_path):
    payload = {
        "entries": [{"date_text": "2020-01", "obs_value": 1.5}],
        "unit_label": "percent",
    }
    (tmp_path / "Öko ^A=F?.json").write_text(json.dumps(payload))
    client = JsonClient(tmp_path.as_uri() + "/{provider}%20{source_id}.json")
    assert client("Öko", "^A=F?") == ProviderResponse(payload["entries"], "percent")


def test_optional_clients_convert_dataframes_to_entries(monkeypatch):
    dates = pd.DatetimeIndex(["2020-02-01"], tz="Asia/Tokyo")
    bars_pdf = pd.DataFrame({"Close": [math.nan], "Volume": [2**40]}, index=dates)
    ticker = SimpleNamespace(history=lambda period: bars_pdf)
    series_pdf = pd.DataFrame(
        {"period": pd.to_datetime(["2020-01", None]), "value": [1.5, math.nan]}
    )
    monkeypatch.setitem(
        sys.modules, "yfinance", SimpleNamespace(Ticker=lambda symbol: ticker)
    )
    monkeypatch.setitem(
        sys.modules, "dbnomics", SimpleNamespace(fetch_series=lambda code: series_pdf)
    )

    assert yfinance_client("any", "AU").entries == [
        {"date_text": "2020-02-01 00:00:00+09:00", "close_price": None, "volume": 2**40}
    ]
    assert dbnomics_client("any", "a/b/c").entries == [
        {"date_text": "2020-01-01", "obs_value": 1.5},
        {"date_text": None, "obs_value": None},
    ]
    series_pdf["UNIT"], series_pdf["OBS_STATUS"] = "percent", ["p", None]
    response = dbnomics_client("any", "a/b/c")
    assert response.unit_label == "percent"
    assert [entry["obs_flag"] for entry in response.entries] == ["p", None]


def test_warehouse_tables_are_replaced_from_lake(spark, feeds, warehouse, tmp_path):
    loader = LakeLoader(warehouse, feeds, tmp_path)
    loader.load()
    loader.refresh(RecordedProvider(feeds))
    loader.load()
    assert_same_rows(warehouse.loaded.table(SERIES.table), REFRESHED_ROWS)
    lake_table = get_snapshot_table(Location(spark, str(tmp_path)), feeds, SERIES)
    assert_same_rows(lake_table.read(), REFRESHED_ROWS)


def test_failed_warehouse_load_logs_no_success(feeds, warehouse, tmp_path, monkeypatch):
    def failing_store(*_):
        raise OSError("load refused")

    monkeypatch.setattr(Namespace, "store", failing_store)
    with pytest.raises(OSError, match="load refused"):
        LakeLoader(warehouse, feeds, tmp_path).refresh(RecordedProvider(feeds))
    assert statuses(warehouse) == ["FAILED"] * 4


def test_lake_location_is_required(feeds, warehouse):
    with pytest.raises(ValueError, match="lake location"):
        LakeLoader(warehouse, feeds, None)


def test_daily_close_merge_is_order_independent_and_idempotent(spark, warehouse):
    def make_quotes_df(*rows):
        quotes = [make_quote("AU", f"2020-01-0{day}", *rest) for day, *rest in rows]
        return spark.createDataFrame(quotes, TABLE_SCHEMAS[QUOTES.table])

    initial_df = make_quotes_df((1, 1.0), (2, 2.0), (3, 3.0))
    older_df = make_quotes_df((1, 9.0, "2025-01-01"), (2, 8.0, "2025-01-01"))
    newer_df = make_quotes_df(
        (1, 1.0, "2026-01-01"), (2, None, "2026-01-01"), (4, 4.0, "2026-01-01")
    )
    results = []
    for name, batches in {
        "once": [older_df, newer_df],
        "twice": [newer_df, older_df, newer_df],
    }.items():
        table = DailyCloseTable(warehouse.root / name, buckets=2)
        table.start_from(initial_df)
        for updates_df in batches:
            table.merge(updates_df)
        results.append(to_sorted_rows(table.read_with_changes()))
    assert results[0] == results[1]
    expected_changes = [
        (1.0, "unchanged"),
        (8.0, "updated"),
        (3.0, "unchanged"),
        (4.0, "inserted"),
    ]
    assert [(row[2], row[4]) for row in results[0]] == expected_changes
