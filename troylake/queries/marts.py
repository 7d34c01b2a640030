"""Queries that rebuild each mart as a table and read it back, or run the mart refresh jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.jobs import build, mart_tables, refresh
from troylake.jobs.incremental import MartSet
from troylake.plans import marts, monthly
from troylake.plans.staging import build_staging_model
from troylake.runtime.scratch import materialize
from troylake.schemas import QUOTES, SUCCESS
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse


def price_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling correlation of each instrument's monthly price with the real rate."""
    mart_df = marts.price_rate_correlation(
        marts.panel(*Feeds(spark, data_dir).market_data)
    )
    return mart_tables.PRICE_RATE_CORRELATION.store(
        Warehouse.scratch(spark).models, mart_df
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with reserves, exchange rate and correlation, stored by month."""
    mart_df = marts.market_summary(marts.panel(*Feeds(spark, data_dir).market_data))
    return mart_tables.MARKET_SUMMARY.store(Warehouse.scratch(spark).models, mart_df)


def valuation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly valuation score from 0 to 100 for each instrument."""
    mart_df = marts.valuation_index(marts.panel(*Feeds(spark, data_dir).market_data))
    return mart_tables.VALUATION_INDEX.store(Warehouse.scratch(spark).models, mart_df)


def market_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices with ETF activity, the dollar index and the ten-year yield."""
    feeds = Feeds(spark, data_dir)
    mart_df = marts.market_drivers(feeds.catalog, monthly.totals(feeds.quotes, QUOTES))
    return mart_tables.MARKET_DRIVERS.store(Warehouse.scratch(spark).models, mart_df)


def supply_vs_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly prices with the market's estimated mine output."""
    feeds = Feeds(spark, data_dir)
    supply_estimate = build_staging_model("stage_supply_estimate", feeds.read)
    mart_df = marts.supply_vs_price(
        feeds.catalog, monthly.totals(feeds.quotes, QUOTES), supply_estimate
    )
    return mart_tables.SUPPLY_VS_PRICE.store(Warehouse.scratch(spark).models, mart_df)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all staging views and marts, and list them with their row counts."""
    warehouse = Warehouse.scratch(spark)
    build.build_models(warehouse, Feeds(spark, data_dir))
    return build.model_inventory(warehouse)


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the published models with its type, description, checks and sources."""
    warehouse = Warehouse.scratch(spark)
    build.build_models(warehouse, Feeds(spark, data_dir))
    return build.model_catalog(warehouse)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest recorded responses, rebuild all models under ``output_dir``, and report all checks."""
    return refresh.full_refresh(
        Warehouse.scratch(spark, output_dir), Feeds(spark, data_dir)
    )


def scheduled_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a daily run after its first task, resume it, and return the valuation mart."""
    warehouse = Warehouse.scratch(spark)

    def create_daily_run() -> refresh.DailyRun:
        return refresh.DailyRun(
            warehouse, Feeds(spark, data_dir), "daily", retry_seconds=0
        )

    create_daily_run().run(refresh.TASKS[:1])
    resumed_run = create_daily_run()
    if resumed_run.run().get("build_models") != SUCCESS:
        raise RuntimeError(
            f"The run ended before the marts were built: {resumed_run.journal.latest()}"
        )
    return warehouse.models.table(mart_tables.VALUATION_INDEX.name)


def incremental_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    first_build: datetime = datetime(2026, 3, 1),
    increments: tuple[datetime, ...] = (datetime(2026, 3, 31),),
) -> DataFrame:
    """Refresh the valuation mart incrementally and return it with the initial build's scores.

    Runs one batch up to each ingestion time in ``increments``, then one for the remaining rows.
    """
    feeds = Feeds(spark, data_dir)
    mart = mart_tables.VALUATION_INDEX
    mart_set = MartSet(
        Warehouse.scratch(spark).models, feeds.catalog, kept=mart_tables.PANEL_MARTS
    )
    mart_set.advance(feeds.landed, until=first_build)
    previous_scores = materialize(
        mart_set.read(mart).select(
            "source_id", "month", F.col("valuation_score").alias("previous_score")
        )
    )
    for cutoff in (*increments, None):
        mart_set.advance(feeds.landed, until=cutoff)
    return mart_set.read(mart).join(previous_scores, ["source_id", "month"], "left")
