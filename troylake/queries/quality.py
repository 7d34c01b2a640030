"""Data quality checks on the models and landing tables."""

from pyspark.sql import DataFrame, SparkSession

from troylake.jobs import build
from troylake.operators.checks import raise_on_failure, validate
from troylake.operators.joins import union_all
from troylake.plans import quality, quotes, staging
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse


def _build_warehouse_with_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    build.build_marts(warehouse, Feeds(spark, data_dir))
    return warehouse


def staging_quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the result of each staging model check. If ``strict``, raise on failure."""
    report = validate(
        staging.stack_staging_models(Feeds(spark, data_dir).read),
        quality.STAGING_CHECKS,
    )
    if strict:
        raise_on_failure(report)
    return report


def mart_quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the marts and return the result of each check. If ``strict``, raise on failure."""
    report = build.validate_marts(_build_warehouse_with_marts(spark, data_dir))
    if strict:
        raise_on_failure(report)
    return report


def mart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and return the row count and null count of each column."""
    return build.mart_profile(_build_warehouse_with_marts(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested sources with missing dates or measures, and the count for each."""
    landing_tables = Feeds(spark, data_dir).landed
    return union_all(
        quality.count_missing_values(df, kind) for kind, df in landing_tables.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dates in each ingested source and report whether their values conflict."""
    landing_tables = Feeds(spark, data_dir).landed
    return union_all(
        quality.find_duplicate_dates(df, kind) for kind, df in landing_tables.items()
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingested rows whose measure is out of range."""
    feeds = Feeds(spark, data_dir)
    return quality.find_implausible_values(feeds.catalog, feeds.landed)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations between the catalog and the data."""
    feeds = Feeds(spark, data_dir)
    return quality.find_integrity_violations(feeds.catalog, feeds.landed, feeds.log)


def price_spike_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that are more than double or less than half the median of their neighbours."""
    feeds = Feeds(spark, data_dir)
    return quotes.find_price_spikes(feeds.catalog, feeds.quotes)


def frozen_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more quoted days over which an instrument's close is unchanged."""
    feeds = Feeds(spark, data_dir)
    return quotes.find_frozen_prices(feeds.catalog, feeds.quotes)


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one month or more in each ingested source's history."""
    landing_tables = Feeds(spark, data_dir).landed
    return union_all(
        quality.find_missing_months(df, kind) for kind, df in landing_tables.items()
    )
