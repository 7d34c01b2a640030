"""Data quality checks for the models, and diagnostic reports on the raw rows that fail them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import month_index
from troylake.functions.numbers import EPSILON
from troylake.operators.checks import (
    AcceptedRange,
    Check,
    NotNull,
    Unique,
    is_out_of_range,
)
from troylake.operators.joins import lookup_join, union_all
from troylake.operators.series import drop_nulls
from troylake.plans import monthly
from troylake.plans.catalog import select_sources
from troylake.runtime.sizing import estimate_grouping_tasks
from troylake.schemas import QUOTES, SERIES, FeedKind


def _primary_key_checks(column: str) -> list[Check]:
    return [NotNull(column), Unique(column)]


STAGING_CHECKS: dict[str, list[Check]] = {
    "stage_prices": [
        *_primary_key_checks("price_date"),
        AcceptedRange("price_usd_per_oz", 0),
    ],
    "stage_real_rates": _primary_key_checks("observation_date"),
    "stage_reserves": [
        NotNull("observation_date"),
        AcceptedRange("gold_reserves_tonnes", 0),
    ],
    "stage_fx": [NotNull("observation_date"), AcceptedRange("usd_per_eur", 0)],
    "stage_etf_activity": [NotNull("flow_date")],
    "stage_dollar_index": _primary_key_checks("market_date"),
    "stage_yields": _primary_key_checks("market_date"),
    "stage_equity_index": _primary_key_checks("market_date"),
    "stage_supply_estimate": [NotNull("production_year")],
    "stage_demand_estimate": [NotNull("quarter_date", once_per=("source_id",))],
}

MART_CHECKS: dict[str, list[Check]] = {
    "price_rate_correlation": [
        *_primary_key_checks("month"),
        NotNull("avg_price"),
        NotNull("avg_rate"),
        NotNull("rolling_corr_12m"),
        AcceptedRange("rolling_corr_12m", -1.01, 1.01, slack=EPSILON),
    ],
    "market_summary": [*_primary_key_checks("month"), NotNull("avg_gold_price_usd")],
    "valuation_index": [
        *_primary_key_checks("month"),
        NotNull("avg_gold_price_usd"),
        NotNull("valuation_score"),
        AcceptedRange("valuation_score", 0, 100, slack=EPSILON),
    ],
    "market_drivers": _primary_key_checks("market_month"),
    "supply_vs_price": [
        *_primary_key_checks("market_year"),
        NotNull("total_mining_production_tonnes"),
        AcceptedRange("total_mining_production_tonnes", 0, slack=EPSILON),
    ],
}

EXPECTED_COLUMNS = {
    QUOTES: ("quote_date", "close_price", "volume"),
    SERIES: ("period_date", "obs_value"),
}
# Rates, yields and oil prices can be negative, so their roles are excluded.
NON_NEGATIVE_ROLES = {QUOTES: ("price",), SERIES: ("reserves", "fx")}
MART_DRIVER_ROLES = ("real_rate", "fx", "reserves", "etf", "dollar_index", "yield_10y")


def count_missing_values(df: DataFrame, kind: FeedKind) -> DataFrame:
    """Count nulls per source and expected column, with the ingestion time of the latest null."""
    null_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("failures"),
            F.count("*").alias("row_count"),
            F.max(F.when(F.col(name).isNull(), F.col("ingested_at"))).alias(
                "last_ingested_at"
            ),
        )
        for name in EXPECTED_COLUMNS[kind]
    ]
    return (
        df.groupBy("source_id")
        .agg(F.array(*null_stats).alias("findings"))
        .select(
            F.lit(kind.table).alias("table_name"), "source_id", F.inline("findings")
        )
        .where(F.col("failures") > 0)
    )


def find_missing_months(df: DataFrame, kind: FeedKind) -> DataFrame:
    """Find ranges of missing months in each source's history. Gaps widen its rolling windows."""
    month = month_index("month")
    next_month = F.lead(month).over(Window.partitionBy("source_id").orderBy("month"))
    return (
        monthly.totals(drop_nulls(df, kind.date), kind)
        .withColumn("month_count", next_month - month - 1)
        .where(F.col("month_count") > 0)
        .select(
            F.lit(kind.table).alias("table_name"),
            "source_id",
            F.add_months("month", 1).alias("from_month"),
            F.add_months("month", "month_count").alias("to_month"),
            "month_count",
        )
    )


def find_duplicate_dates(df: DataFrame, kind: FeedKind) -> DataFrame:
    """Find duplicate dates per source, with their row counts and distinct value counts.

    Nearly every key is unique, so map-side aggregation would only waste memory. The data is
    shuffled once, with a partition count that scales with its size. Including the date in the
    partition key avoids skew from large sources.
    """
    dated_df = drop_nulls(df, kind.date).select("source_id", kind.date, kind.value)
    return (
        dated_df.repartition(estimate_grouping_tasks(dated_df), "source_id", kind.date)
        .groupBy("source_id", F.col(kind.date).alias("repeated_date"))
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(kind.value).alias("distinct_values"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(kind.table).alias("table_name"), "*")
    )


def find_range_violations(
    df: DataFrame,
    kind: FeedKind,
    rule_name: str,
    min_value: Column | float | None = None,
    max_value: Column | float | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Find raw rows whose value is out of range. Each bound can be a constant or a column."""
    low = F.lit(min_value).cast("double")
    high = F.lit(max_value).cast("double")
    return df.where(is_out_of_range(F.col(kind.value), low, high, inclusive)).select(
        F.lit(kind.table).alias("table_name"),
        F.lit(rule_name).alias("rule_name"),
        "source_id",
        F.col(kind.date).alias("row_date"),
        F.col(kind.value).alias("checked_value"),
        low.alias("min_value"),
        high.alias("max_value"),
    )


def find_implausible_values(
    catalog: DataFrame, raw_dfs: Mapping[FeedKind, DataFrame]
) -> DataFrame:
    """Find closes outside the daily low-high range, and negative values in non-negative roles."""
    violations = [
        find_range_violations(
            raw_dfs[QUOTES],
            QUOTES,
            "within_day_range",
            F.col("low_price"),
            F.col("high_price"),
        )
    ]
    for kind, roles in NON_NEGATIVE_ROLES.items():
        negative_df = find_range_violations(
            raw_dfs[kind], kind, "non_negative", min_value=0
        )
        violations.append(
            lookup_join(
                negative_df, select_sources(catalog, *roles), ["source_id"], "left_semi"
            )
        )
    return union_all(violations)


def find_integrity_violations(
    catalog: DataFrame, raw_dfs: Mapping[FeedKind, DataFrame], ingestion_log: DataFrame
) -> DataFrame:
    """Find unknown sources, sources without data, and instruments with a missing driver."""
    tables = {kind.table: df for kind, df in raw_dfs.items()} | {
        "ingestion_log": ingestion_log
    }
    row_counts = (
        union_all(
            df.select("source_id", F.lit(n).alias("table")) for n, df in tables.items()
        )
        .groupBy("source_id")
        .agg(*(F.count_if(F.col("table") == name).alias(name) for name in tables))
    )
    market_roles = catalog.groupBy("market_id").agg(
        *(
            F.bool_or(F.col("feed_role") == role).alias(role)
            for role in MART_DRIVER_ROLES
        )
    )

    def build_violation(
        problem: str, condition: Column, detail: Column | str, row_count: Column
    ) -> Column:
        fields = {
            "problem": F.lit(problem),
            "detail": F.lit(detail),
            "row_count": row_count,
        }
        return F.when(
            condition, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    role = F.col("feed_role")
    quote_count = F.col(QUOTES.table)
    total_count = quote_count + F.col(SERIES.table)
    violations = [
        *(
            build_violation(
                "unknown_source", role.isNull() & (F.col(n) > 0), n, F.col(n)
            )
            for n in tables
        ),
        build_violation(
            "no_data", role.isNotNull() & (total_count == 0), role, total_count
        ),
        *(
            build_violation(
                "missing_driver",
                (role == "price") & ~F.col(driver),
                driver,
                quote_count,
            )
            for driver in MART_DRIVER_ROLES
        ),
    ]
    return (
        lookup_join(catalog, market_roles, ["market_id"])
        .join(row_counts, "source_id", "full")
        .fillna(0, list(tables))
        .select("source_id", F.inline(F.array(*violations)))
        .where(F.col("problem").isNotNull())
        .select("problem", "source_id", "detail", "row_count")
    )
