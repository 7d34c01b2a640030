"""Research queries on the valuation index and price correlations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from troylake.plans import correlations, marts, valuation
from troylake.plans.returns import monthly_prices, build_returns_and_rates
from troylake.sources.feeds import Feeds

AS_OF_DAYS = (date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.panel(*Feeds(spark, data_dir).market_data)


def valuation_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = AS_OF_DAYS
) -> DataFrame:
    """Compare the point-in-time score on each of ``days`` with the same month's current score."""
    return valuation.compute_scores_as_of(*Feeds(spark, data_dir).market_data, days)


def valuation_index_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index built from deduplicated values with the one that includes duplicates."""
    return valuation.build_deduplicated_index(*Feeds(spark, data_dir).market_data)


def valuation_without_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's score and its components without look-ahead bias."""
    return valuation.score_without_lookahead(_load_panel(spark, data_dir))


def valuation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month-over-month score change to the three score components."""
    return valuation.attribute_score_changes(_load_panel(spark, data_dir))


def valuation_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each instrument's scores under 66 alternative weight combinations."""
    return valuation.compute_weight_sensitivity(_load_panel(spark, data_dir))


def valuation_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten scores with their previous-month ranks."""
    return valuation.rank_top_scores(
        marts.valuation_index(_load_panel(spark, data_dir))
    )


def valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the one-, three- and twelve-month forward returns for each score band."""
    feeds = Feeds(spark, data_dir)
    prices = monthly_prices(feeds.catalog, feeds.quotes)
    return valuation.backtest_scores(
        valuation_without_lookahead(spark, data_dir), prices
    )


def rolling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling sums, sums of squares and cross products of monthly price and real rate."""
    return correlations.compute_rolling_moments(_load_panel(spark, data_dir))


def correlation_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each instrument is a safe haven or decoupled from real rates."""
    return correlations.find_correlation_regimes(
        marts.price_rate_correlation(_load_panel(spark, data_dir))
    )


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each instrument's price with each quoted driver in its market."""
    feeds = Feeds(spark, data_dir)
    return correlations.driver_correlations(feeds.catalog, feeds.quotes)


def rate_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether real rates lead or lag each instrument, at offsets of up to six months."""
    return correlations.rate_lead_lag(
        build_returns_and_rates(*Feeds(spark, data_dir).market_data)
    )


def daily_rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each instrument with the dollar index over a rolling window of 60 common dates."""
    feeds = Feeds(spark, data_dir)
    return correlations.compute_daily_dollar_correlation(feeds.catalog, feeds.quotes)


def instrument_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly returns between the instruments in each market."""
    feeds = Feeds(spark, data_dir)
    return correlations.correlate_instrument_pairs(feeds.catalog, feeds.quotes)


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster instruments that are linked by correlation, directly or transitively."""
    feeds = Feeds(spark, data_dir)
    return correlations.cluster_instruments(feeds.catalog, feeds.quotes)
