"""Queries that publish each staging model as a temp view of the same name."""

from pyspark.sql import DataFrame, SparkSession

from troylake.plans.staging import build_staging_model
from troylake.sources.feeds import Feeds


def _publish_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    build_staging_model(model, Feeds(spark, data_dir).read).createOrReplaceTempView(
        model
    )
    return spark.table(model)


def stage_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage instrument closes in USD per troy ounce and per tonne."""
    return _publish_model(spark, data_dir, "stage_prices")


def stage_real_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ten-year real interest rates, labelled with their origin."""
    return _publish_model(spark, data_dir, "stage_real_rates")


def stage_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage official reserves in troy ounces and tonnes."""
    return _publish_model(spark, data_dir, "stage_reserves")


def stage_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage exchange rates in USD per EUR, labelled with their origin."""
    return _publish_model(spark, data_dir, "stage_fx")


def stage_etf_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ETF volumes and closes as a proxy for fund activity."""
    return _publish_model(spark, data_dir, "stage_etf_activity")


def stage_dollar_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage dollar index closes."""
    return _publish_model(spark, data_dir, "stage_dollar_index")


def stage_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ten-year yield closes."""
    return _publish_model(spark, data_dir, "stage_yields")


def stage_equity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage equity index closes."""
    return _publish_model(spark, data_dir, "stage_equity_index")


def stage_supply_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage yearly mine output, estimated from each supply plan's linear trend."""
    return _publish_model(spark, data_dir, "stage_supply_estimate")


def stage_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage deterministic synthetic demand for each quarter in which an instrument has a price."""
    return _publish_model(spark, data_dir, "stage_demand_estimate")
