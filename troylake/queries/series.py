"""Time-series queries over the ingested quotes and observations."""

from pyspark.sql import DataFrame, SparkSession

from troylake.plans import observations, quotes
from troylake.plans.returns import build_returns_and_rates
from troylake.plans.staging import build_staging_model
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quotes to the latest close per source and day."""
    return quotes.daily_closes(Feeds(spark, data_dir).quotes)


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's percent change from the previous quote."""
    return quotes.percent_change(Feeds(spark, data_dir).quotes)


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest two quotes for each source."""
    return quotes.get_latest_quotes(Feeds(spark, data_dir).quotes)


def latest_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null open, close and volume for each source."""
    return quotes.get_latest_non_null(Feeds(spark, data_dir).quotes)


def min_max_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale close and volume to [0, 1] within each source."""
    return quotes.min_max_normalize(Feeds(spark, data_dir).quotes)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's closes into monthly, quarterly and yearly bars."""
    return quotes.period_bars(daily_closes(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's one- and twelve-month returns, with the change in the real rate."""
    return build_returns_and_rates(*Feeds(spark, data_dir).market_data).select(
        "source_id",
        "month",
        "market_id",
        "avg_price",
        "return_1m",
        "return_12m",
        "rate_change",
    )


def daily_price_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each daily price to EUR using its market's most recent exchange rate."""
    feeds = Feeds(spark, data_dir)
    return quotes.daily_price_eur(
        feeds.catalog, feeds.quotes, build_staging_model("stage_fx", feeds.read)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles over each instrument's history."""
    feeds = Feeds(spark, data_dir)
    return quotes.estimate_price_quantiles(feeds.catalog, feeds.quotes)


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of quoted sources and source-days by month, by year and overall."""
    return quotes.estimate_feed_coverage(Feeds(spark, data_dir).quotes)


def macro_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each economic series to a dense monthly calendar, forward-filling gaps."""
    return observations.fill_monthly_gaps(Feeds(spark, data_dir).observations)


def observation_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of every observation and store it as a table."""
    vintages = observations.build_vintages(Feeds(spark, data_dir).observations)
    return Warehouse.scratch(spark).models.store("observation_vintages", vintages)


def reserve_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's reserve accumulation and market share."""
    feeds = Feeds(spark, data_dir)
    return observations.reserve_accumulation(feeds.catalog, feeds.observations)
