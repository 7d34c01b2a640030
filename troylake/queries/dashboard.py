"""KPIs, tables and chart series for the market dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troylake.jobs.mart_tables import MARKET_SUMMARY, VALUATION_INDEX
from troylake.plans import marts, serving
from troylake.queries.marts import market_drivers
from troylake.runtime.scratch import materialize
from troylake.runtime.session import run_concurrently
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse

# Default dashboard date range. Pass None to use each instrument's first or last date.
PERIOD_START = date(2019, 3, 15)
PERIOD_END = date(2025, 9, 1)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest price, change, correlation, score and reserves."""
    feeds = Feeds(spark, data_dir)
    scored_panel = marts.with_valuation_score(marts.panel(*feeds.market_data))
    return serving.kpi_snapshot(feeds.catalog, feeds.quotes, scored_panel)


def price_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's first and last price date, which bound the selectable period."""
    feeds = Feeds(spark, data_dir)
    return serving.price_date_bounds(feeds.catalog, feeds.quotes)


def period_daily_prices(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = PERIOD_END,
) -> DataFrame:
    """Return the daily prices in a period, ranked newest first per instrument."""
    feeds = Feeds(spark, data_dir)
    return serving.period_daily_prices(feeds.catalog, feeds.quotes, start, end)


def period_overview(
    spark: SparkSession,
    data_dir: str,
    start: date | None = PERIOD_START,
    end: date | None = PERIOD_END,
) -> DataFrame:
    """Return the monthly summary and score for a period, read from the stored marts."""
    feeds = Feeds(spark, data_dir)
    models = Warehouse.scratch(spark).models
    scored_panel = materialize(
        marts.with_valuation_score(marts.panel(*feeds.market_data)).drop(
            *marts.SCORE_COMPONENTS
        )
    )
    summary, valuation = run_concurrently(
        spark,
        lambda: MARKET_SUMMARY.store(models, marts.market_summary(scored_panel)),
        lambda: VALUATION_INDEX.store(models, marts.index_rows(scored_panel)),
    )
    scored_summary = serving.build_scored_summary(summary, valuation)
    return serving.period_overview(
        feeds.catalog, feeds.quotes, scored_summary, start, end
    )


def driver_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart series for ETF activity since 2005 and the dollar index since 1971."""
    return serving.driver_series(market_drivers(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each instrument's full history to at most 100 points, preserving extremes."""
    feeds = Feeds(spark, data_dir)
    return serving.downsample_prices(feeds.catalog, feeds.quotes)
