"""Incremental updates match a full rebuild and process only the data that changed."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.tables import to_datetime, month, make_quote, source, make_example_tables
from troylake.dashboard import Dashboard
from troylake.jobs import build
from troylake.jobs.incremental import MartSet, get_affected_catalog
from troylake.jobs.ingest import get_snapshot_table
from troylake.jobs.mart_tables import (
    MARKET_SUMMARY,
    MARTS,
    PANEL_MARTS,
    VALUATION_INDEX,
    Mart,
)
from troylake.plans import marts, monthly, staging
from troylake.runtime.scratch import Scratch
from troylake.schemas import FEED_KINDS, QUOTES
from troylake.storage.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("bucketed")

# This late-arriving quote makes February's mean equal January's, so February loses its score.
LATE_QUOTE = make_quote("price", "2020-02-20", 1400.0, at="2025-06-01")


@pytest.fixture
def tables():
    """Return the example tables with a second instrument added."""
    tables = make_example_tables()
    tables["feed_catalog"].append(source("other"))
    tables["daily_quotes"] += [
        make_quote("other", month(n), 5.0 + n % 3) for n in range(6)
    ]
    return tables


@pytest.fixture
def built(feeds_of, tables, warehouse):
    """Write the snapshots, build the models, and return the feeds and the quotes table."""
    feeds = feeds_of(**tables)
    for kind in FEED_KINDS:
        get_snapshot_table(warehouse.landing.folder, feeds, kind).overwrite(
            feeds.landed[kind]
        )
    build.build_models(warehouse, feeds)
    return feeds, get_snapshot_table(warehouse.landing.folder, feeds, QUOTES)


def assert_matches_full_rebuild(warehouse, feeds, quotes_df, marts_to_check=MARTS):
    totals_df = monthly.totals(quotes_df, QUOTES)
    supply_df = staging.build_staging_model("stage_supply_estimate", feeds.read)
    scored_df = marts.with_valuation_score(
        marts.panel(feeds.catalog, quotes_df, feeds.observations)
    )
    expected_by_mart = {mart.name: mart.read_off(scored_df) for mart in PANEL_MARTS} | {
        "market_drivers": marts.market_drivers(feeds.catalog, totals_df),
        "supply_vs_price": marts.supply_vs_price(feeds.catalog, totals_df, supply_df),
    }
    for mart in marts_to_check:
        published_df = warehouse.models.table(mart.name).select(*mart.columns)
        assert_same_rows(published_df, expected_by_mart[mart.name])


def get_mart_revisions(warehouse):
    return [mart.files(warehouse.models).revision() for mart in MARTS]


@pytest.mark.parametrize(
    ("changed", "instruments"),
    [("a", ["a"]), ("fx", ["a", "b"]), ("etf", []), ("far", ["far"]), ("unknown", [])],
)
def test_finds_instruments_affected_by_changed_source(feeds_of, changed, instruments):
    market_sources = [
        source("a"),
        source("b"),
        source("fx", "fx"),
        source("etf", "etf"),
    ]
    catalog_df = feeds_of(
        feed_catalog=[*market_sources, source("far", market_id=2)]
    ).catalog
    affected_df = get_affected_catalog(
        catalog_df, catalog_df.where(F.col("source_id") == changed)
    )
    assert (
        sorted(row[0] for row in affected_df.where("feed_role = 'price'").collect())
        == instruments
    )


def test_increment_recomputes_history_of_affected_instruments_only(
    feeds_of, tables, warehouse
):
    tables["daily_quotes"].append(LATE_QUOTE)
    feeds = feeds_of(**tables)
    mart_set = MartSet(warehouse.models, feeds.catalog, kept=PANEL_MARTS)
    mart_set.advance(feeds.landed, until=to_datetime("2025-01-01"))
    assert mart_set.read(VALUATION_INDEX).count() == 8

    for until in ("2026-01-01", "2026-01-01", "2025-01-01"):
        mart_set.advance(feeds.landed, until=to_datetime(until))
    assert get_mart_revisions(warehouse) == [2, 2, 2, 0, 0]
    assert len(VALUATION_INDEX.files(warehouse.models).changed_since(1).remainders) == 1
    assert mart_set.read(VALUATION_INDEX).count() == 7
    assert mart_set.covered_through() == to_datetime("2025-06-01")
    assert_matches_full_rebuild(warehouse, feeds, feeds.quotes, PANEL_MARTS)


def test_late_row_updates_dashboard_reading_only_affected_buckets(
    spark, built, warehouse, buckets_read
):
    feeds, quotes_table = built
    reader_warehouse = Warehouse.scratch(spark, str(warehouse.root))
    score_before = (
        Dashboard(reader_warehouse, feeds, "price").kpis().first().latest_score
    )
    quotes_table.merge(
        spark.createDataFrame([LATE_QUOTE], quotes_table.schema), lambda df: df
    )

    buckets_read.clear()
    build.catch_up(warehouse, feeds)
    bucket_counts = {table: len(buckets) for table, buckets in buckets_read.items()}
    # Totals are read for the instrument and for its three drivers of each feed kind.
    assert bucket_counts.pop("quotes") <= 4 and bucket_counts.pop("series") <= 3
    assert bucket_counts == dict.fromkeys(
        [QUOTES.table, *(mart.name for mart in MARTS)], 1
    )

    assert_matches_full_rebuild(warehouse, feeds, quotes_table.read())
    scores_df = (
        warehouse.models.table("valuation_index")
        .where("source_id = 'price'")
        .sort("month")
    )
    score_after = (
        Dashboard(reader_warehouse, feeds, "price").kpis().first().latest_score
    )
    assert (
        score_after
        == scores_df.collect()[-1].valuation_score
        != pytest.approx(score_before)
    )


def test_detects_in_place_update_and_ignores_noop_overwrite(built, warehouse):
    feeds, quotes_table = built
    quotes_table.overwrite(quotes_table.read())
    build.catch_up(warehouse, feeds)
    assert get_mart_revisions(warehouse) == [1, 1, 1, 1, 1]

    factor = F.when(F.col("source_id") == "etf", 2).otherwise(1)
    quotes_table.overwrite(
        quotes_table.read().withColumn("close_price", F.col("close_price") * factor)
    )
    build.catch_up(warehouse, feeds)
    assert get_mart_revisions(warehouse) == [1, 1, 1, 2, 1]
    assert_matches_full_rebuild(warehouse, feeds, quotes_table.read())


def test_detects_closes_swapped_between_months_without_aggregating_other_sources(
    feeds_of, tables, warehouse, monkeypatch
):
    unchanged_quotes = [make_quote("idle", month(n, 1970), 1.0) for n in range(500)]
    base_quotes = tables.pop("daily_quotes") + unchanged_quotes
    row_counts = []
    original_materialize = Scratch.materialize

    def catch_up_with_closes(*closes):
        new_quotes = [
            make_quote("other", month(n), close) for n, close in enumerate(closes)
        ]
        feeds = feeds_of(**tables, daily_quotes=base_quotes + new_quotes)
        build.catch_up(warehouse, feeds)
        return feeds

    def spy_materialize(scratch, df):
        materialized_df = original_materialize(scratch, df)
        row_counts.append(materialized_df.count())
        return materialized_df

    catch_up_with_closes(10.0, 20.0)
    monkeypatch.setattr(Scratch, "materialize", spy_materialize)
    feeds = catch_up_with_closes(20.0, 10.0)
    assert max(row_counts) < len(unchanged_quotes)
    assert_matches_full_rebuild(warehouse, feeds, feeds.quotes, [MARKET_SUMMARY])


def test_failed_catch_up_leaves_each_mart_intact_and_rerun_recovers(
    built, warehouse, monkeypatch
):
    (feeds, quotes_table), original_store = built, Mart.store

    def failing_store(mart, *args):
        if mart is MARKET_SUMMARY:
            raise OSError("disk full")
        return original_store(mart, *args)

    quotes_table.overwrite(quotes_table.read().where("source_id != 'other'"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Mart, "store", failing_store)
        build.catch_up(warehouse, feeds)
    assert_matches_full_rebuild(warehouse, feeds, feeds.quotes, [MARKET_SUMMARY])
    assert_matches_full_rebuild(
        warehouse, feeds, quotes_table.read(), [VALUATION_INDEX]
    )
    build.catch_up(warehouse, feeds)
    assert_matches_full_rebuild(warehouse, feeds, quotes_table.read(), [MARKET_SUMMARY])


def test_catch_up_detects_backdated_rows_and_reference_data_changes(
    feeds_of, tables, warehouse
):
    catalog = {row["source_id"]: row for row in tables["feed_catalog"]}

    def assert_caught_up(**catalog_overrides):
        tables["feed_catalog"] = [
            entry for entry in (catalog | catalog_overrides).values() if entry
        ]
        feeds = feeds_of(**tables)
        build.catch_up(warehouse, feeds)
        assert_matches_full_rebuild(warehouse, feeds, feeds.quotes)

    tables["daily_quotes"].append(
        make_quote("price", month(0), 1.0, at="9999-12-31 23:59:59.999999")
    )
    assert_caught_up()
    tables["daily_quotes"].append(make_quote("price", month(1), 1.0, at="2020-01-01"))
    tables["supply_plans"][0]["base_tonnes"] = 1.0
    assert_caught_up()
    assert_caught_up(fx=source("fx", "fx", market_id=2))
    assert_caught_up(price=None)
