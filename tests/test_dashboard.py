"""Test that panels served from a persisted warehouse match the reference SQL run on the feeds."""

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from troylake.dashboard import Dashboard
from troylake.jobs.build import build_models
from troylake.queries.dashboard import PERIOD_END, PERIOD_START
from troylake.queries.registry import plain_sql
from troylake.sources.feeds import Feeds
from troylake.storage.audit import AuditLog
from troylake.storage.warehouse import Warehouse

PANELS = {
    "kpi_snapshot": Dashboard.kpis,
    "price_date_bounds": Dashboard.date_bounds,
    "period_daily_prices": lambda dashboard: dashboard.daily_prices(
        PERIOD_START, PERIOD_END
    ),
    "chart_downsample": Dashboard.price_chart,
    "period_overview": lambda dashboard: dashboard.overview(PERIOD_START, PERIOD_END),
    "driver_series": Dashboard.drivers,
    "supply_vs_price": Dashboard.supply,
    "ingestion_history": Dashboard.history,
    "ingestion_health": Dashboard.health,
}


@pytest.fixture(scope="module")
def built(spark, messy_folder):
    """Return a built warehouse, reopened under a name not yet in the catalog, and its feeds."""
    warehouse = Warehouse.scratch(spark)
    feeds = Feeds(spark, messy_folder)
    build_models(warehouse, feeds)
    AuditLog(warehouse.landing).start_from(feeds.log)
    return Warehouse.scratch(spark, str(warehouse.root)), feeds


@pytest.mark.parametrize("name", PANELS)
def test_panel_matches_reference_sql(built, messy_folder, name):
    assert_matches_sql(PANELS[name](Dashboard(*built)), messy_folder, plain_sql(name))


def test_instrument_filter_does_not_change_kpis(built):
    expected_df = Dashboard(*built).kpis().where("source_id = 'AU=F'")
    assert_same_rows(Dashboard(*built, instrument="AU=F").kpis(), expected_df)


def test_unbounded_date_range_returns_all_dated_prices_newest_first(built):
    dashboard = Dashboard(*built, instrument="AU=F")
    price_dates = [row.price_date for row in dashboard.daily_prices().collect()]
    staged_rows = (
        built[0].models.table("stage_prices").where("source_id = 'AU=F'").collect()
    )
    assert price_dates == sorted(
        (row.price_date for row in staged_rows if row.price_date), reverse=True
    )
