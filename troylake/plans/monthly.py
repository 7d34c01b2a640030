"""Monthly totals shared by the marts.

Landed rows are pre-aggregated to a sum and a count per source and month before any join. Partial
aggregation happens map-side, so a skewed source shuffles only one row per month and task. Totals
are also additive across a market's sources, the months of a year and streaming micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troylake.functions.units import reserves_in_tonnes
from troylake.operators.series import drop_nulls
from troylake.plans.catalog import instruments, select_sources
from troylake.runtime.sizing import fits_broadcast
from troylake.schemas import SERIES, FeedKind

MACRO_DRIVERS = ("avg_rate", "avg_dxy", "avg_yield_10y")
QUOTED_DRIVERS = ("etf", "dollar_index", "yield_10y")


def totals(df: DataFrame, kind: FeedKind) -> DataFrame:
    """Aggregate non-null values to ``source_id, month, total, row_count``.

    Rows with a null date are grouped under a null month.
    """
    return (
        to_row_totals(df, kind)
        .groupBy("source_id", "month")
        .agg(F.sum("total").alias("total"), F.count("*").alias("row_count"))
    )


def to_row_totals(df: DataFrame, kind: FeedKind, *extra_cols: Column) -> DataFrame:
    """Project each non-null value to the totals schema, with a ``row_count`` of 1."""
    return drop_nulls(df, kind.value).select(
        "source_id",
        F.trunc(kind.date, "month").alias("month"),
        F.col(kind.value).alias("total"),
        F.lit(1).cast("bigint").alias("row_count"),
        *extra_cols,
    )


def prepare_market_totals(
    df: DataFrame, kind: FeedKind, catalog: DataFrame
) -> DataFrame:
    """Return totals to roll up by market, pre-aggregated only if the catalog can't be broadcast."""
    return to_row_totals(df, kind) if fits_broadcast(catalog) else totals(df, kind)


def pooled_sum(role: str) -> Column:
    """Return an aggregate expression that sums the totals of one role."""
    return F.sum(F.when(F.col("feed_role") == role, F.col("total")))


def pooled_mean(role: str | None = None) -> Column:
    """Return an aggregate expression for the mean of the underlying rows, optionally for one role."""
    if role is None:
        return F.sum("total") / F.sum("row_count")
    return pooled_sum(role) / F.sum(
        F.when(F.col("feed_role") == role, F.col("row_count"))
    )


def compute_instrument_prices(quote_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter totals to instruments and add ``market_id`` and the mean close, ``avg_price``."""
    return quote_totals.join(instruments(catalog), "source_id").withColumn(
        "avg_price", F.col("total") / F.col("row_count")
    )


def aggregate_market_economics(
    observation_totals: DataFrame, catalog: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean real rate, mean exchange rate and total reserves per market and month."""
    return (
        observation_totals.join(select_sources(catalog, *SERIES.roles), "source_id")
        .groupBy("market_id", *by, "month")
        .agg(
            pooled_mean("real_rate").alias("avg_rate"),
            pooled_mean("fx").alias("avg_fx_usd_eur"),
            reserves_in_tonnes(pooled_sum("reserves")).alias(
                "total_gold_reserves_tonnes"
            ),
        )
    )


def aggregate_market_quotes(quote_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute ETF activity, mean dollar index and mean ten-year yield per market and month."""
    return (
        quote_totals.join(select_sources(catalog, *QUOTED_DRIVERS), "source_id")
        .groupBy("market_id", "month")
        .agg(
            pooled_sum("etf").alias("total_etf_flow_usd_mn"),
            pooled_mean("dollar_index").alias("avg_dxy"),
            pooled_mean("yield_10y").alias("avg_yield_10y"),
        )
    )


def aggregate_market_rates(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``market_id, month, avg_rate`` for the months in which a market has a real rate."""
    return (
        prepare_market_totals(drop_nulls(observations, SERIES.date), SERIES, catalog)
        .join(select_sources(catalog, "real_rate"), "source_id")
        .groupBy("market_id", "month")
        .agg(pooled_mean().alias("avg_rate"))
    )


def macro_conditions(
    catalog: DataFrame, quote_totals: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return ``market_id, month`` and the ``MACRO_DRIVERS`` for months where none is null."""
    joined = aggregate_market_rates(observations, catalog).join(
        aggregate_market_quotes(quote_totals, catalog), ["market_id", "month"]
    )
    return drop_nulls(joined, *MACRO_DRIVERS).select(
        "market_id", "month", *MACRO_DRIVERS
    )
