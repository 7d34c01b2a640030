"""Transformations that build the five data marts.

The correlation, summary and valuation marts all derive from one *panel*: a row per instrument and
month, joined to its market's metrics. The panel is repartitioned by instrument once, and all
downstream windows reuse that partitioning. Duplicate and revised landed rows are all included.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import month_index
from troylake.functions.numbers import min_max_scale, nan_to_null
from troylake.functions.units import per_tonne
from troylake.operators.rolling import TrailingWindow, with_correlation
from troylake.operators.series import drop_nulls
from troylake.plans import monthly
from troylake.plans.catalog import instruments, join_market
from troylake.schemas import QUOTES, SERIES

CORRELATION_MONTHS = 12
SCORE_COMPONENTS = ("norm_reserves", "norm_eur_strength", "norm_safe_haven_status")


class IndexWeights(NamedTuple):
    """Component weights of the valuation index, in the order of ``SCORE_COMPONENTS``."""

    reserves: float = 0.4
    currency: float = 0.3
    correlation: float = 0.3


def panel(catalog: DataFrame, quotes: DataFrame, observations: DataFrame) -> DataFrame:
    """Build the panel from the landed tables."""
    return build_panel_from_totals(
        catalog,
        monthly.totals(quotes, QUOTES),
        monthly.prepare_market_totals(observations, SERIES, catalog),
    )


def build_panel_from_totals(
    catalog: DataFrame,
    quote_totals: DataFrame,
    observation_totals: DataFrame,
    by: Sequence[str] = (),
    window_months: int = CORRELATION_MONTHS,
) -> DataFrame:
    """Join each instrument's monthly prices to its market's metrics and add the rolling correlation.

    Missing metrics stay null and are not forward-filled. The correlation window counts only months
    with a real rate, so gaps extend its calendar span. ``by`` lists extra grouping columns that
    identify separate versions of the totals, which are computed independently in one plan.
    """
    prices = monthly.compute_instrument_prices(
        drop_nulls(quote_totals, "month"), catalog
    ).select(
        *by,
        "source_id",
        "market_id",
        "month",
        F.col("avg_price").alias("avg_gold_price_usd"),
    )
    economics = monthly.aggregate_market_economics(observation_totals, catalog, by)
    aligned = (
        join_market(prices, economics, [*by, "month"], "left")
        .withColumn("has_rate", F.col("avg_rate").isNotNull())
        .repartition("source_id")
    )
    window = TrailingWindow([*by, "source_id", "has_rate"], "month", window_months)
    return with_correlation(
        aligned, "avg_gold_price_usd", "avg_rate", window, "rolling_corr_12m"
    )


def price_rate_correlation(panel: DataFrame) -> DataFrame:
    """Return the rolling correlation of price and real rate for the months where it is defined.

    Near -1 the instrument behaves as a safe haven: it gains when real rates fall.
    """
    return drop_nulls(panel.where("has_rate"), "rolling_corr_12m").select(
        "source_id",
        "month",
        F.col("avg_gold_price_usd").alias("avg_price"),
        "avg_rate",
        "rolling_corr_12m",
    )


def market_summary(panel: DataFrame) -> DataFrame:
    """Build the denormalized monthly summary.

    The EUR price is a ratio of monthly means, and is null when the exchange rate is 0.
    """
    price = F.col("avg_gold_price_usd")
    return panel.select(
        "source_id",
        "month",
        price,
        per_tonne(price).alias("avg_gold_price_usd_ton"),
        "total_gold_reserves_tonnes",
        "avg_fx_usd_eur",
        "rolling_corr_12m",
        F.try_divide(price, "avg_fx_usd_eur").alias("gold_price_eur"),
    )


def weighted_sum(weights: Sequence[Column | float]) -> Column:
    """Return the weighted sum of the ``SCORE_COMPONENTS`` columns."""
    first, second, third = (
        F.col(name) * w for name, w in zip(SCORE_COMPONENTS, weights, strict=True)
    )
    return first + second + third


def with_valuation_score(
    summary: DataFrame,
    weights: IndexWeights = IndexWeights(),
    by: Sequence[str] = (),
    look_ahead: bool = True,
) -> DataFrame:
    """Add ``SCORE_COMPONENTS`` and ``valuation_score`` to a summary or panel.

    Only months with reserves, an exchange rate and a correlation are scored. Reserves and the rate
    in EUR per USD are each min-max scaled over those months, so the currency component rises as
    the euro weakens. With ``look_ahead`` the bounds cover the full history, so a new minimum or
    maximum changes past scores; without it they use an expanding window up to the current month.
    """
    reserves = F.col("total_gold_reserves_tonnes")
    fx_rate = F.col("avg_fx_usd_eur")
    correlation = F.col("rolling_corr_12m")
    is_complete = reserves.isNotNull() & fx_rate.isNotNull() & correlation.isNotNull()

    window = Window.partitionBy(*by, "source_id")
    if not look_ahead:
        window = window.orderBy("month").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    inputs = {
        "_reserves": F.when(is_complete, reserves),
        "_eur_per_usd": F.when(is_complete, F.try_divide(F.lit(1.0), fx_rate)),
    }
    bounds = {
        name + suffix: aggregate(name).over(window)
        for name in inputs
        for suffix, aggregate in (("_low", F.min), ("_high", F.max))
    }
    scaled = [
        min_max_scale(
            F.col(name), F.col(f"{name}_low"), F.col(f"{name}_high"), ignore_noise=True
        )
        for name in inputs
    ]
    return (
        summary.withColumns(inputs)
        .withColumns(bounds)
        .withColumns(dict(zip(SCORE_COMPONENTS, [*scaled, 1 - (correlation + 1) / 2])))
        .withColumn(
            "valuation_score",
            F.when(is_complete, nan_to_null(100 * weighted_sum(weights))),
        )
        .drop(*inputs, *bounds)
    )


def get_scored_months(summary: DataFrame, **options) -> DataFrame:
    """Apply ``with_valuation_score`` and keep the rows with a non-null score."""
    return drop_nulls(with_valuation_score(summary, **options), "valuation_score")


def index_rows(scored: DataFrame) -> DataFrame:
    """Select the valuation mart from the output of ``with_valuation_score``."""
    return drop_nulls(scored, "valuation_score").select(
        "source_id", "month", "avg_gold_price_usd", "valuation_score"
    )


def valuation_index(
    summary: DataFrame, weights: IndexWeights = IndexWeights()
) -> DataFrame:
    """Build a monthly score from 0 to 100; higher means more supportive conditions for the metal."""
    return index_rows(with_valuation_score(summary, weights))


def market_drivers(catalog: DataFrame, quote_totals: DataFrame) -> DataFrame:
    """Join monthly prices to ETF activity, the dollar index and the ten-year yield.

    Prices with a null date are kept as one null-month row per instrument, so that data quality
    checks can detect them.
    """
    # Null months get sentinel join keys that never match. Null keys wouldn't match either, but Spark
    # would push a not-null filter into one side's scan and could no longer reuse it for both sides.
    month = month_index("month")
    prices = monthly.compute_instrument_prices(quote_totals, catalog)
    prices = prices.withColumn("period", F.coalesce(month, F.lit(-1)))
    drivers = monthly.aggregate_market_quotes(quote_totals, catalog)
    drivers = drivers.withColumn("period", F.coalesce(month, F.lit(-2))).drop("month")
    return join_market(prices, drivers, ["period"], "left").select(
        "source_id",
        F.col("month").alias("market_month"),
        F.col("avg_price").alias("gold_price_usd"),
        "total_etf_flow_usd_mn",
        "avg_dxy",
        "avg_yield_10y",
    )


def aggregate_yearly_supply(supply_estimate: DataFrame) -> DataFrame:
    """Sum estimated mine output per market and year across all of the market's plans."""
    return supply_estimate.groupBy(
        "market_id", F.col("production_year").alias("market_year")
    ).agg(F.sum("production_tonnes").alias("total_mining_production_tonnes"))


def supply_vs_price(
    catalog: DataFrame, quote_totals: DataFrame, supply_estimate: DataFrame
) -> DataFrame:
    """Join yearly mine output to the year's mean daily price, for years that have both."""
    prices = (
        quote_totals.groupBy("source_id", F.year("month").alias("market_year"))
        .agg(monthly.pooled_mean().alias("avg_gold_price_usd"))
        .join(instruments(catalog), "source_id")
    )
    return join_market(
        prices, aggregate_yearly_supply(supply_estimate), ["market_year"], "inner"
    ).select(
        "source_id",
        "market_year",
        "total_mining_production_tonnes",
        "avg_gold_price_usd",
    )
