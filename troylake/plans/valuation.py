"""Valuation index analyses: point-in-time scores, attribution, weight sensitivity and backtests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import timestamp_ntz_lit
from troylake.functions.numbers import DECIMALS
from troylake.operators.joins import union_all
from troylake.operators.months import value_at_month_offset
from troylake.operators.series import drop_nulls, get_latest_rows
from troylake.operators.slices import RangeSlices
from troylake.plans import marts, monthly
from troylake.plans.catalog import instruments, prefilter_sources
from troylake.plans.observations import get_current_values
from troylake.plans.quotes import daily_closes
from troylake.runtime.scratch import materialize
from troylake.schemas import QUOTES, SERIES, FeedKind

HORIZON_MONTHS = (1, 3, 12)
_WEIGHT_PCT_COLUMNS = ("reserves_pct", "currency_pct", "correlation_pct")


def score_without_lookahead(summary: DataFrame) -> DataFrame:
    """Compute the score and its components using only history up to each month, for backtests."""
    return marts.get_scored_months(summary, look_ahead=False).select(
        "source_id", "month", *marts.SCORE_COMPONENTS, "valuation_score"
    )


def attribute_score_changes(
    summary: DataFrame, weights: marts.IndexWeights = marts.IndexWeights()
) -> DataFrame:
    """Compute each component's contribution, in points, to the month-over-month score change."""
    contributions = {
        f"{label}_points": 100
        * weight
        * (F.col(component) - value_at_month_offset(component, -1))
        for (label, weight), component in zip(
            weights._asdict().items(), marts.SCORE_COMPONENTS, strict=True
        )
    }
    changes = (
        marts.get_scored_months(summary, weights=weights)
        .withColumns(contributions)
        .select("source_id", "month", "valuation_score", *contributions)
        .withColumn("score_change", sum(map(F.col, contributions)))
    )
    return drop_nulls(changes, "score_change")


def compute_scores_as_of(
    catalog: DataFrame,
    quotes: DataFrame,
    observations: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return the latest score as of the start of each date, with that month's current score.

    A single scan aggregates the ingested rows for every cutoff, and all versions are scored together.
    """
    version_filters = [
        *(F.col("ingested_at") < timestamp_ntz_lit(day) for day in as_of_dates),
        F.lit(True),
    ]
    current_version = len(as_of_dates)

    def aggregate_by_version(df: DataFrame, kind: FeedKind) -> DataFrame:
        totals = [
            F.struct(
                F.lit(version).alias("version"),
                F.sum(F.when(in_version, F.col(kind.value))).alias("total"),
                F.count_if(in_version).alias("row_count"),
            )
            for version, in_version in enumerate(version_filters)
        ]
        return (
            drop_nulls(df, kind.date, kind.value)
            .groupBy("source_id", F.trunc(kind.date, "month").alias("month"))
            .agg(F.array(*totals).alias("totals"))
            .select("source_id", "month", F.inline("totals"))
            .where(F.col("row_count") > 0)
        )

    scores = _score_against_baseline(
        catalog,
        aggregate_by_version(quotes, QUOTES),
        aggregate_by_version(observations, SERIES),
        baseline=current_version,
    )
    cutoff_dates = F.lit([day.isoformat() for day in as_of_dates]).cast("array<date>")
    return get_latest_rows(scores, ["source_id", "version"], ["month"], 1).select(
        F.get(cutoff_dates, "version").alias("as_of"),
        "source_id",
        "month",
        F.col("valuation_score").alias("score_then"),
        F.col("baseline_score").alias("score_now"),
    )


def build_deduplicated_index(
    catalog: DataFrame, quotes: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build the index from deduplicated values, with a ``raw_score`` that includes duplicates."""

    def union_versioned_totals(
        raw_df: DataFrame, deduplicated_df: DataFrame, kind: FeedKind
    ) -> DataFrame:
        return union_all(
            monthly.totals(df, kind).withColumn("version", F.lit(version))
            for version, df in enumerate([raw_df, deduplicated_df])
        )

    closes = daily_closes(prefilter_sources(quotes, instruments(catalog))).repartition(
        "source_id"
    )
    return _score_against_baseline(
        catalog,
        union_versioned_totals(quotes, closes, QUOTES),
        union_versioned_totals(observations, get_current_values(observations), SERIES),
        baseline=0,
    ).select(
        "source_id",
        "month",
        "avg_gold_price_usd",
        "valuation_score",
        F.col("baseline_score").alias("raw_score"),
    )


def compute_weight_sensitivity(summary: DataFrame, step_pct: int = 10) -> DataFrame:
    """Summarize each instrument's scores for every weight combination that sums to 100 percent.

    Weights are multiples of ``step_pct``. Scenarios are exploded and aggregated within each
    instrument's partition, without a shuffle.
    """
    if step_pct <= 0 or 100 % step_pct:
        raise ValueError("step_pct must divide 100")
    reserves_pct, currency_pct, correlation_pct = map(F.col, _WEIGHT_PCT_COLUMNS)
    score = marts.weighted_sum([reserves_pct, currency_pct, correlation_pct])
    zero, step = F.lit(0), F.lit(step_pct)
    return (
        marts.get_scored_months(summary)
        .withColumn("reserves_pct", F.explode(F.sequence(zero, F.lit(100), step)))
        .withColumn(
            "currency_pct", F.explode(F.sequence(zero, 100 - reserves_pct, step))
        )
        .withColumn("correlation_pct", 100 - reserves_pct - currency_pct)
        .groupBy("source_id", *_WEIGHT_PCT_COLUMNS)
        .agg(
            F.min(score).alias("min_score"),
            F.avg(score).alias("avg_score"),
            F.max(score).alias("max_score"),
            F.max_by(score, "month").alias("latest_score"),
        )
    )


def rank_top_scores(index: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` scores across all markets, with their previous-month ranks.

    To avoid ranking a full month, the top rows come from a top-k applied before the shuffle, and
    each previous rank is computed by counting the rows that ranked at or above it that month.
    """
    scores = materialize(
        index.select(
            "source_id",
            "month",
            "valuation_score",
            F.round("valuation_score", DECIMALS).alias("level"),
        ).withColumn("level_before", value_at_month_offset("level", -1))
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("level"), "source_id")
    top_scores = scores.withColumn(
        "score_rank", F.row_number().over(rank_window)
    ).where(F.col("score_rank") <= top_n)
    # Safe to broadcast: at most ``top_n`` rows per calendar month, regardless of instrument count.
    previous_scores = F.broadcast(
        drop_nulls(top_scores, "level_before").select(
            F.add_months("month", -1).alias("month"),
            F.col("source_id").alias("leader"),
            F.col("level_before").alias("leader_level"),
        )
    )
    level = F.col("level")
    leader_level = F.col("leader_level")
    wins_tie = (level == leader_level) & (F.col("source_id") <= F.col("leader"))
    previous_ranks = (
        scores.join(previous_scores, "month")
        .groupBy(
            F.add_months("month", 1).alias("month"), F.col("leader").alias("source_id")
        )
        .agg(
            F.count_if((level > leader_level) | wins_tie)
            .cast("int")
            .alias("previous_rank")
        )
    )
    return top_scores.join(previous_ranks, ["month", "source_id"], "left").select(
        "month", "score_rank", "source_id", "valuation_score", "previous_rank"
    )


def backtest_scores(
    scores: DataFrame, prices: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """Compute mean and exact median forward returns per ten-point score band and horizon in months."""
    price = F.col("avg_price")
    forward_returns = prices.withColumns(
        {str(n): value_at_month_offset(price, n) / price - 1 for n in horizons}
    )
    unclamped_band = F.floor(F.round("valuation_score", DECIMALS) / 10)
    score_band = F.least(F.greatest(unclamped_band, F.lit(0)), F.lit(9)).cast("int")
    group_keys = ["score_band", "horizon_months"]
    banded_returns = materialize(
        scores.withColumn("score_band", score_band)
        .join(forward_returns, ["source_id", "month"])
        .unpivot(
            "score_band", [str(n) for n in horizons], "horizon_months", "forward_return"
        )
        .withColumn("horizon_months", F.col("horizon_months").cast("int"))
        .where(F.col("forward_return").isNotNull())
    )
    medians = RangeSlices(banded_returns, group_keys, ["forward_return"]).median(
        "median_return"
    )
    return (
        banded_returns.groupBy(*group_keys)
        .agg(F.count("*").alias("cases"), F.avg("forward_return").alias("mean_return"))
        .join(medians, group_keys)
    )


def _score_against_baseline(
    catalog: DataFrame,
    quote_totals: DataFrame,
    observation_totals: DataFrame,
    baseline: int,
) -> DataFrame:
    """Score each ``version`` of the totals and return non-baseline rows with ``baseline_score``."""
    group_keys = ["version"]
    panel = marts.build_panel_from_totals(
        catalog, quote_totals, observation_totals, group_keys
    )
    is_baseline = F.col("version") == baseline
    source_month_window = Window.partitionBy("source_id", "month")
    baseline_score = F.max(F.when(is_baseline, F.col("valuation_score"))).over(
        source_month_window
    )
    return (
        marts.get_scored_months(panel, by=group_keys)
        .withColumn("baseline_score", baseline_score)
        .where(~is_baseline)
    )
