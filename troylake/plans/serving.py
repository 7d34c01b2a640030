"""Serving queries for dashboards. Filters and aggregations run in Spark; only results are collected."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.dates import within
from troylake.functions.numbers import nan_to_null, percent_change
from troylake.operators.joins import lookup_join
from troylake.operators.months import latest_value
from troylake.operators.slices import RangeSlices
from troylake.plans.catalog import instruments, prefilter_sources
from troylake.plans.quotes import QUOTE_ORDER, get_valid_closes, get_latest_quotes
from troylake.plans.staging import PRICES
from troylake.runtime.scratch import Scratch, materialize_for_join

# Maps each driver chart to its column in the drivers mart and its start month.
DRIVER_CHARTS = {
    "etf_activity": ("total_etf_flow_usd_mn", date(2005, 1, 1)),
    "dollar_index": ("avg_dxy", date(1971, 1, 1)),
}

_MONTHLY_KPIS = {
    "latest_correlation": "rolling_corr_12m",
    "latest_score": "valuation_score",
    "latest_reserves_tonnes": "total_gold_reserves_tonnes",
}


def get_last_two_quotes(quotes: DataFrame) -> DataFrame:
    """Collect up to two latest valid closes per ``source_id`` into ``last_two``, newest first."""
    newest_first = F.sort_array(F.collect_list(F.struct(*QUOTE_ORDER)), asc=False)
    return (
        get_latest_quotes(quotes, 2)
        .groupBy("source_id")
        .agg(newest_first.alias("last_two"))
    )


def with_price_kpis(df: DataFrame) -> DataFrame:
    """Add the latest price and its change from ``last_two``. A single quote is compared to itself."""
    latest = F.element_at("last_two", 1)
    previous = F.element_at("last_two", -1)
    return df.withColumns(
        {
            "price_date": latest["quote_date"],
            "latest_price": latest["close_price"],
            "previous_price": previous["close_price"],
            "price_change_pct": percent_change(
                latest["close_price"], previous["close_price"]
            ),
        }
    )


def kpi_snapshot(
    catalog: DataFrame, quotes: DataFrame, scored_summary: DataFrame
) -> DataFrame:
    """Build the latest KPIs for each instrument from its quotes and the scored summary.

    Drivers are published with different lags, so each monthly KPI independently takes its latest
    available value, or 0 if there is none.
    """
    instruments_df = instruments(catalog).select("source_id")
    price_kpis = with_price_kpis(
        get_last_two_quotes(prefilter_sources(quotes, instruments_df))
    )
    agg_exprs = [
        latest_value(nan_to_null(F.col(column)), "month").alias(name)
        for name, column in _MONTHLY_KPIS.items()
    ]
    monthly_kpis = scored_summary.groupBy("source_id").agg(*agg_exprs)
    return (
        instruments_df.join(
            price_kpis.drop("last_two", "previous_price"), "source_id", "left"
        )
        .join(monthly_kpis, "source_id", "left")
        .fillna(0.0, list(_MONTHLY_KPIS))
    )


def period_daily_prices(
    catalog: DataFrame,
    quotes: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return staged prices in a date range, with ``date_rank`` 1 on each instrument's latest day.

    An omitted bound defaults to the instrument's first or last price date.
    """
    period_closes = get_valid_closes(quotes).where(
        within(F.col("quote_date"), start, end)
    )
    closes = prefilter_sources(period_closes, instruments(catalog))
    ranked_df = RangeSlices(closes, ["source_id"], ["quote_date"]).with_descending_rank(
        "date_rank"
    )
    return PRICES.apply(ranked_df, catalog, also=["date_rank"]).drop("market_id")


def price_date_bounds(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each instrument's first and last price date, which bound the selectable date range."""
    return (
        get_valid_closes(quotes)
        .groupBy("source_id")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
        )
        .join(instruments(catalog), "source_id", "left_semi")
    )


def build_scored_summary(summary: DataFrame, valuation: DataFrame) -> DataFrame:
    """Left join the valuation mart's score onto the summary mart by source and month."""
    scores = valuation.select("source_id", "month", "valuation_score")
    return summary.join(scores, ["source_id", "month"], "left")


def period_overview(
    catalog: DataFrame,
    quotes: DataFrame,
    scored_summary: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter the scored summary to months whose first day falls in a date range.

    Values are computed over the full history and are not recomputed for the range. An omitted bound
    defaults to the instrument's first or last price date, so a partial first month is excluded.
    """
    overview = scored_summary.where(within(F.col("month"), start, end))
    if start is not None:
        return overview
    return (
        overview.join(price_date_bounds(catalog, quotes), "source_id")
        .where(F.col("month") >= F.col("first_date"))
        .select(*overview.columns)
    )


def driver_series(drivers: DataFrame) -> DataFrame:
    """Unpivot the ``DRIVER_CHARTS`` columns to long format, keeping months with null values."""
    points = [
        F.struct(
            F.lit(driver).alias("driver"),
            F.col(column).alias("driver_value"),
            within(F.col("market_month"), start_month).alias("charted"),
        )
        for driver, (column, start_month) in DRIVER_CHARTS.items()
    ]
    return (
        drivers.select("source_id", "market_month", F.inline(F.array(*points)))
        .where("charted")
        .select("source_id", "driver", "market_month", "driver_value")
    )


def downsample_prices(
    catalog: DataFrame,
    quotes: DataFrame,
    num_buckets: int = 100,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Downsample each instrument's prices into equal-width date buckets with min, max and mean."""
    bounds = materialize_for_join(price_date_bounds(catalog, quotes), scratch)
    elapsed_days = F.datediff("quote_date", "first_date").cast("bigint")
    bucket_no = F.floor(
        num_buckets * elapsed_days / (F.datediff("last_date", "first_date") + 1)
    ).cast("int")
    return (
        lookup_join(get_valid_closes(quotes), bounds, ["source_id"])
        .groupBy("source_id", bucket_no.alias("bucket_no"))
        .agg(
            F.min("quote_date").alias("from_date"),
            F.max("quote_date").alias("to_date"),
            F.min("close_price").alias("min_price"),
            F.max("close_price").alias("max_price"),
            F.avg("close_price").alias("avg_price"),
            F.count("*").alias("row_count"),
        )
    )
