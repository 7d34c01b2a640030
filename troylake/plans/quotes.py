"""Analyses of quote histories at daily grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions import numbers
from troylake.operators import series
from troylake.operators.as_of import AsOfHistory
from troylake.operators.joins import lookup_join
from troylake.operators.series import drop_nulls
from troylake.plans.catalog import instruments, prefilter_sources
from troylake.runtime.scratch import materialize_for_join

# Sort order within a source: trading day, then ingestion time, then close as a tiebreaker.
QUOTE_ORDER = ("quote_date", "ingested_at", "close_price")
BAR_GRAINS = ("month", "quarter", "year")
PRICE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def get_valid_closes(quotes: DataFrame) -> DataFrame:
    """Select ``source_id`` and ``QUOTE_ORDER`` from quotes with a non-null date and close."""
    return drop_nulls(quotes, "quote_date", "close_price").select(
        "source_id", *QUOTE_ORDER
    )


def daily_closes(quotes: DataFrame) -> DataFrame:
    """Deduplicate to the latest ingested close per source and day, taking the highest on ties.

    A later null never overwrites an existing close.
    """
    latest_df = series.get_latest_version(
        get_valid_closes(quotes),
        ["source_id", "quote_date"],
        ["ingested_at", "close_price"],
    )
    return latest_df.select("source_id", "quote_date", "close_price", "ingested_at")


def get_instrument_closes(catalog: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return ``daily_closes`` for instruments only, bounded to one row per instrument-day."""
    instruments_df = instruments(catalog)
    return daily_closes(prefilter_sources(quotes, instruments_df)).join(
        instruments_df, "source_id"
    )


def percent_change(quotes: DataFrame) -> DataFrame:
    """Compute each close's percent change from the previous one; the first is compared to itself."""
    changes = series.compute_pct_changes(
        quotes, ["source_id"], ["quote_date", "ingested_at"], "close_price"
    )
    return changes.withColumnRenamed("previous", "previous_close")


def get_latest_quotes(quotes: DataFrame, n: int = 2) -> DataFrame:
    """Return each source's latest ``n`` valid closes, duplicates included, ranked by ``recency``."""
    latest_df = series.get_latest_rows(
        get_valid_closes(quotes), ["source_id"], QUOTE_ORDER, n
    )
    return latest_df.select("source_id", "recency", *QUOTE_ORDER)


def get_latest_non_null(quotes: DataFrame) -> DataFrame:
    """Return each source's latest non-null open, close and volume independently, or 0 if none."""
    aliases = {"open_price": "open", "close_price": "close", "volume": "volume"}
    latest_df = series.get_latest_values(
        quotes, ["source_id"], ["quote_date", "ingested_at"], [*aliases]
    )
    columns = []
    for name, alias in aliases.items():
        columns.append(F.coalesce(f"{name}.value", F.lit(0)).alias(f"latest_{alias}"))
        columns.append(F.col(f"{name}.quote_date").alias(f"{alias}_date"))
    return latest_df.select("source_id", *columns)


def min_max_normalize(quotes: DataFrame) -> DataFrame:
    """Scale close and volume to [0, 1] within each series, so that series can be compared."""
    aliases = {"close_price": "scaled_close", "volume": "scaled_volume"}
    measures = quotes.select("source_id", "quote_date", *aliases)
    return series.with_min_max_scaled(measures, ["source_id"], aliases)


def period_bars(closes: DataFrame) -> DataFrame:
    """Aggregate daily closes into monthly bars, then roll those up to quarters and years."""
    partitioned_df = closes.repartition("source_id")
    monthly_bars = partitioned_df.groupBy(
        "source_id", F.trunc("quote_date", "month").alias("month")
    ).agg(
        F.min_by("close_price", "quote_date").alias("first_close"),
        F.max("close_price").alias("max_close"),
        F.min("close_price").alias("min_close"),
        F.max_by("close_price", "quote_date").alias("last_close"),
        F.sum("close_price").alias("total"),
        F.count("*").alias("quoted_days"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in BAR_GRAINS
    ]
    return (
        monthly_bars.select("*", F.inline(F.array(*periods)))
        .groupBy("source_id", "grain", "period_start")
        .agg(
            F.min_by("first_close", "month").alias("first_close"),
            F.max("max_close").alias("max_close"),
            F.min("min_close").alias("min_close"),
            F.max_by("last_close", "month").alias("last_close"),
            (F.sum("total") / F.sum("quoted_days")).alias("avg_close"),
            F.sum("quoted_days").alias("quoted_days"),
        )
    )


def daily_price_eur(catalog: DataFrame, quotes: DataFrame, fx: DataFrame) -> DataFrame:
    """Convert valid instrument closes to EUR with an as-of join to the market's staged FX rates."""
    daily_rates = (
        drop_nulls(fx, "observation_date")
        .groupBy("market_id", F.col("observation_date").alias("fx_date"))
        .agg(F.avg("usd_per_eur").alias("usd_per_eur"))
    )
    rates = AsOfHistory(daily_rates, ["market_id"], "fx_date")
    instruments_df = materialize_for_join(rates.with_horizon(instruments(catalog)))
    closes = get_valid_closes(quotes)
    return rates.join(
        lookup_join(closes, instruments_df, ["source_id"]), "quote_date"
    ).select(
        "source_id",
        F.col("quote_date").alias("price_date"),
        F.col("close_price").alias("price_usd_per_oz"),
        "fx_date",
        "usd_per_eur",
        F.try_divide("close_price", "usd_per_eur").alias("price_eur_per_oz"),
    )


def find_price_spikes(
    catalog: DataFrame,
    quotes: DataFrame,
    window_radius: int = 5,
    min_closes: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Find closes more than ``factor`` times above or below their centered rolling median.

    A misplaced decimal point passes every range check but distorts the monthly mean.
    """
    window = Window.partitionBy("source_id").orderBy("quote_date")
    offsets = range(-window_radius, window_radius + 1)
    neighbours = {
        f"_{i}": F.lead("close_price", k).over(window) for i, k in enumerate(offsets)
    }
    close = F.col("close_price")
    median = F.col("local_median")
    size = F.size("sorted")
    # Prefilter to avoid sorting: a close within ``factor`` of the min and max cannot be a spike.
    is_candidate = (close > factor * F.least(*neighbours)) | (
        close < F.greatest(*neighbours) / factor
    )
    lower, upper = (
        F.get("sorted", F.shiftright(count, 1)) for count in (size - 1, size)
    )
    return (
        get_instrument_closes(catalog, quotes)
        .withColumns(neighbours)
        .where(is_candidate)
        .withColumn("sorted", F.sort_array(F.array_compact(F.array(*neighbours))))
        .withColumn("local_median", F.when(size >= min_closes, (lower + upper) / 2))
        .where((median > 0) & ((close > factor * median) | (close < median / factor)))
        .select("source_id", "quote_date", close, median)
    )


def find_frozen_prices(
    catalog: DataFrame, quotes: DataFrame, min_days: int = 10
) -> DataFrame:
    """Find runs of at least ``min_days`` quoted days on which an instrument's close is unchanged.

    A stale feed that repeats its last value passes every check but weakens the correlation.
    """
    window = Window.partitionBy("source_id").orderBy("quote_date")
    price_changed = ~F.col("close_price").eqNullSafe(F.lag("close_price").over(window))
    return (
        get_instrument_closes(catalog, quotes)
        .withColumn("moved_on", F.when(price_changed, F.col("quote_date")))
        .withColumn("from_date", F.max("moved_on").over(window))
        .groupBy("source_id", "from_date")
        .agg(
            F.max("quote_date").alias("to_date"),
            F.count("*").alias("quoted_days"),
            F.max("close_price").alias("close_price"),
        )
        .where(F.col("quoted_days") >= min_days)
    )


def estimate_price_quantiles(
    catalog: DataFrame, quotes: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate price quantiles per instrument with a mergeable sketch (rank error ``1 / accuracy``)."""
    instruments_df = instruments(catalog)
    quantiles = F.percentile_approx(
        "close_price", list(PRICE_QUANTILES.values()), accuracy
    )
    return (
        drop_nulls(prefilter_sources(quotes, instruments_df), "close_price")
        .groupBy("source_id")
        .agg(F.count("*").alias("price_count"), quantiles.alias("bands"))
        .join(instruments_df, "source_id")
        .select(
            "source_id",
            "price_count",
            *(F.get("bands", i).alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        )
    )


def estimate_feed_coverage(quotes: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct counts of sources and source-days per month, per year and overall.

    One scan builds HyperLogLog sketches per month, with a standard error under 1 percent at the
    default ``precision``. Yearly and overall counts merge the monthly sketches.
    """
    sketch_keys = {
        "source_count": F.xxhash64("source_id"),
        "source_day_count": F.xxhash64("source_id", "quote_date"),
    }
    monthly_sketches = (
        get_valid_closes(quotes)
        .groupBy(F.trunc("quote_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key, precision).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    agg_exprs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_keys
        ),
    ]
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("month", grain).alias("period_start")
        )
        for grain in ("month", "year")
    ]
    by_period = monthly_sketches.select("*", F.inline(F.array(*periods))).groupBy(
        "grain", "period_start"
    )
    overall = monthly_sketches.agg(*agg_exprs).withColumn("grain", F.lit("all"))
    return by_period.agg(*agg_exprs).unionByName(overall, allowMissingColumns=True)


def diff_daily_closes(old_quotes: DataFrame, new_quotes: DataFrame) -> DataFrame:
    """Return the days whose latest close was added, removed or changed between two snapshots."""
    versions = (
        get_valid_closes(old_quotes)
        .withColumn("is_new", F.lit(False))
        .unionByName(get_valid_closes(new_quotes).withColumn("is_new", F.lit(True)))
    )
    version = F.struct("ingested_at", "close_price")
    is_new = F.col("is_new")
    old, new = F.col("old_close"), F.col("new_close")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        versions.groupBy("source_id", "quote_date")
        .agg(
            F.max(F.when(~is_new, version))["close_price"].alias("old_close"),
            F.max(F.when(is_new, version))["close_price"].alias("new_close"),
        )
        .where(~old.eqNullSafe(new))
        .select("source_id", "quote_date", change_kind.alias("change_kind"), old, new)
    )


def compute_monthly_means_without_nan(typed_quotes: DataFrame) -> DataFrame:
    """Compute monthly mean closes, excluding and counting nulls and NaNs. Infinities are kept."""
    close = F.col("close_price")
    non_nan_close = numbers.nan_to_null(close)
    return (
        drop_nulls(typed_quotes, "quote_date")
        .groupBy("source_id", F.trunc("quote_date", "month").alias("month"))
        .agg(
            F.count_if(close.isNull()).alias("null_rows"),
            F.count_if(F.isnan(close)).alias("nan_rows"),
            F.count(non_nan_close).alias("kept_rows"),
            F.avg(non_nan_close).alias("avg_close"),
        )
    )
