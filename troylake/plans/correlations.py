"""Correlations of instrument prices with real rates, other drivers and each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import month_index
from troylake.functions.numbers import DECIMALS, EPSILON, has_variation
from troylake.functions.statistics import pearson, value_range
from troylake.operators import pairs, rolling
from troylake.operators.components import find_connected_components
from troylake.operators.joins import lookup_join
from troylake.operators.months import month_island_id
from troylake.operators.series import drop_nulls
from troylake.plans import monthly
from troylake.plans.catalog import (
    instruments,
    join_market,
    prefilter_sources,
    select_sources,
)
from troylake.plans.marts import CORRELATION_MONTHS
from troylake.plans.quotes import daily_closes
from troylake.plans.returns import monthly_prices, with_returns
from troylake.schemas import QUOTES

MIN_COMMON_MONTHS = 12
QUOTED_DRIVERS = tuple(role for role in QUOTES.roles if role != "price")


def compute_rolling_moments(
    panel: DataFrame, window_months: int = CORRELATION_MONTHS
) -> DataFrame:
    """Compute trailing sums of monthly price (x) and real rate (y) over months that have both."""
    window = rolling.TrailingWindow(["source_id"], "month", window_months)
    moments = rolling.moment_columns(
        F.col("avg_gold_price_usd"), F.col("avg_rate"), window
    )
    return panel.where("has_rate").select("source_id", "month", *moments)


def find_correlation_regimes(
    correlation: DataFrame, safe_haven_threshold: float = -0.5
) -> DataFrame:
    """Group consecutive months into safe-haven or decoupled regimes by price-rate correlation."""
    is_safe_haven = F.round("rolling_corr_12m", DECIMALS) <= safe_haven_threshold
    return (
        correlation.withColumn(
            "regime", F.when(is_safe_haven, "safe_haven").otherwise("decoupled")
        )
        .withColumn("spell", month_island_id(["source_id", "regime"]))
        .groupBy("source_id", "regime", "spell")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("month_count"),
            F.avg("rolling_corr_12m").alias("avg_correlation"),
        )
        .select(
            "source_id",
            "start_month",
            "end_month",
            "regime",
            "month_count",
            "avg_correlation",
        )
    )


def driver_correlations(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the correlation and slope of each instrument's monthly price on each quoted driver."""
    totals = monthly.totals(drop_nulls(quotes, "quote_date"), QUOTES)
    driver_levels = (
        totals.join(select_sources(catalog, *QUOTED_DRIVERS), "source_id")
        .groupBy("market_id", "month")
        .agg(*(monthly.pooled_mean(role).alias(role) for role in QUOTED_DRIVERS))
    )
    price, level = F.col("avg_price"), F.col("level")
    both_vary = has_variation(F.min(price), F.max(price)) & has_variation(
        F.min(level), F.max(level)
    )
    return (
        join_market(
            monthly.compute_instrument_prices(totals, catalog),
            driver_levels,
            ["month"],
            "inner",
        )
        .unpivot(["source_id", "avg_price"], list(QUOTED_DRIVERS), "driver", "level")
        .where(level.isNotNull())
        .groupBy("source_id", "driver")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.when(both_vary, pearson(price, level)).alias("correlation"),
            F.when(both_vary, F.regr_slope(price, level)).alias("slope"),
        )
        .where(F.col("month_count") >= MIN_COMMON_MONTHS)
    )


def rate_lead_lag(returns: DataFrame, max_lag: int = 6) -> DataFrame:
    """Compute the cross-correlation of returns with rate changes at each monthly lead and lag.

    A positive ``lag_months`` means that rates lead returns. Neighbouring months are collected with
    a window over the instrument's own rows, which avoids a self-join per lag.
    """
    month = month_index("month")
    lag_window = (
        Window.partitionBy("source_id").orderBy(month).rangeBetween(-max_lag, max_lag)
    )
    rate_change = F.struct(
        month.alias("rate_month"), F.col("rate_change").alias("rate_move")
    )
    both_vary = (value_range("return_1m") >= EPSILON) & (
        value_range("rate_move") >= EPSILON
    )
    lagged_pairs = returns.withColumn(
        "moves", F.collect_list(rate_change).over(lag_window)
    ).select("source_id", "month", "return_1m", F.inline("moves"))
    return (
        drop_nulls(lagged_pairs, "return_1m", "rate_move")
        .groupBy("source_id", (month - F.col("rate_month")).alias("lag_months"))
        .agg(
            F.count("*").cast("int").alias("pair_count"),
            F.when(both_vary, pearson("return_1m", "rate_move")).alias("correlation"),
        )
        .where(F.col("pair_count") >= MIN_COMMON_MONTHS)
    )


def compute_daily_dollar_correlation(
    catalog: DataFrame, quotes: DataFrame, window_days: int = 60
) -> DataFrame:
    """Compute each instrument's rolling correlation with its market's dollar index.

    Only days on which both have a close are included.
    """
    sources = select_sources(catalog, "price", "dollar_index")
    closes = daily_closes(prefilter_sources(quotes, sources)).join(sources, "source_id")
    is_price = F.col("feed_role") == "price"
    dollar_index = (
        closes.where(~is_price)
        .groupBy("market_id", "quote_date")
        .agg(F.avg("close_price").alias("dxy_close"))
    )
    joined = join_market(closes.where(is_price), dollar_index, ["quote_date"], "inner")
    aligned = joined.select("source_id", "quote_date", "close_price", "dxy_close")
    window = rolling.TrailingWindow(["source_id"], "quote_date", window_days)
    return rolling.with_correlation(
        aligned, "close_price", "dxy_close", window, "rolling_corr"
    )


def correlate_instrument_pairs(
    catalog: DataFrame, quotes: DataFrame, block_size: int = pairs.BLOCK_SIZE
) -> DataFrame:
    """Compute the correlation matrix of monthly returns within each market."""
    matrix = pairs.compute_pairwise_correlations(
        _build_return_series(catalog, quotes), MIN_COMMON_MONTHS, block_size
    )
    return matrix.select(
        F.col("series_a").alias("source_a"),
        F.col("series_b").alias("source_b"),
        F.col("group").alias("market_id"),
        F.col("periods").alias("month_count"),
        "correlation",
    )


def cluster_instruments(
    catalog: DataFrame,
    quotes: DataFrame,
    min_correlation: float = 0.8,
    block_size: int = pairs.BLOCK_SIZE,
) -> DataFrame:
    """Cluster instruments into connected components of strongly correlated returns.

    The cluster ID is the smallest ``source_id`` in the cluster. An instrument with no edges forms
    a singleton cluster.
    """
    series = _build_return_series(catalog, quotes)
    edges = pairs.find_correlation_edges(
        series, MIN_COMMON_MONTHS, min_correlation, DECIMALS, block_size
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "source_id")
    sizes = roots.groupBy(F.col("root").alias("cluster_id")).count()
    members = (
        instruments(catalog)
        .join(roots, "source_id", "left")
        .select("source_id", F.coalesce("root", "source_id").alias("cluster_id"))
    )
    return lookup_join(members, sizes, ["cluster_id"], "left").select(
        "source_id",
        "cluster_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("cluster_size"),
    )


def _build_return_series(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    sources = instruments(catalog)
    market_sizes = lookup_join(
        sources, sources.groupBy("market_id").count(), ["market_id"]
    ).drop("market_id")
    returns = drop_nulls(with_returns(monthly_prices(catalog, quotes)), "return_1m")
    return returns.join(market_sizes, "source_id").select(
        F.col("market_id").alias("group"),
        F.col("count").alias("group_size"),
        F.col("source_id").alias("series"),
        month_index("month").alias("period"),
        F.col("return_1m").alias("value"),
    )
