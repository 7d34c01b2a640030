"""Monthly instrument returns, computed from deduplicated, positive closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.operators.months import value_at_month_offset
from troylake.plans.catalog import instruments, join_market, prefilter_sources
from troylake.plans.monthly import aggregate_market_rates
from troylake.plans.quotes import daily_closes


def monthly_prices(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate positive daily closes by instrument and month.

    Output columns: ``source_id, month, avg_price, last_price, quoted_days, market_id``.
    """
    instruments_df = instruments(catalog)
    return (
        daily_closes(prefilter_sources(quotes, instruments_df))
        .where(F.col("close_price") > 0)
        .repartition("source_id")
        .groupBy("source_id", F.trunc("quote_date", "month").alias("month"))
        .agg(
            F.avg("close_price").alias("avg_price"),
            F.max_by("close_price", "quote_date").alias("last_price"),
            F.count("*").alias("quoted_days"),
        )
        .join(instruments_df, "source_id")
    )


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``return_1m`` and ``return_12m`` by calendar month; null if the base month is missing."""
    price = F.col("avg_price")
    return prices.withColumns(
        {
            f"return_{months}m": price / value_at_month_offset(price, -months) - 1
            for months in (1, 12)
        }
    )


def build_returns_and_rates(
    catalog: DataFrame, quotes: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build monthly prices and returns, joined to the ``rate_change`` of each instrument's market."""
    rate_change = F.col("avg_rate") - value_at_month_offset(
        "avg_rate", -1, keys=["market_id"]
    )
    rate_changes_df = aggregate_market_rates(observations, catalog).select(
        "market_id", "month", rate_change.alias("rate_change")
    )
    prices = monthly_prices(catalog, quotes)
    return with_returns(join_market(prices, rate_changes_df, ["month"], "left"))
