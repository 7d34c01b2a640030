"""Analyses of economic series: revision history, gap filling and reserve accumulation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.numbers import EPSILON
from troylake.functions.units import reserves_in_tonnes
from troylake.operators.months import forward_fill_months, value_at_month_offset
from troylake.operators.series import drop_nulls, get_latest_version
from troylake.operators.slices import RangeSlices
from troylake.plans import monthly
from troylake.plans.catalog import join_market, prefilter_sources, select_sources
from troylake.schemas import SERIES

_PERIOD_KEY = ("source_id", "period_date")


def _drop_null_observations(observations: DataFrame) -> DataFrame:
    return drop_nulls(observations, "period_date", "obs_value")


def get_current_values(observations: DataFrame) -> DataFrame:
    """Return the latest ingested value per source and period, breaking ties by highest value."""
    return get_latest_version(
        _drop_null_observations(observations), _PERIOD_KEY, ["ingested_at", "obs_value"]
    )


def build_vintages(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each period's value, valid over ``[valid_from, valid_to)``.

    Reloading an unchanged value does not create a vintage; reverting to an older value does.
    """
    valid_obs = _drop_null_observations(observations).withColumnRenamed(
        "ingested_at", "valid_from"
    )
    slices = RangeSlices(valid_obs, _PERIOD_KEY, ["valid_from"])
    valid_from = F.col("valid_from")
    value = F.col("obs_value")

    loads = valid_obs.groupBy(*_PERIOD_KEY, valid_from).agg(
        F.max(value).alias("obs_value")
    )
    loads = slices.with_running(
        loads, "load_before", F.max, F.struct(valid_from, value)
    )
    revisions = loads.where(~value.eqNullSafe(F.col("load_before.obs_value"))).drop(
        "load_before"
    )
    revisions = slices.with_running(revisions, "earlier", F.sum, F.lit(1))
    revisions = slices.with_running(
        revisions, "valid_to", F.min, valid_from, later=True
    )
    vintage_no = (F.coalesce("earlier", F.lit(0)) + 1).cast("int")
    return revisions.select(
        *_PERIOD_KEY, vintage_no.alias("vintage_no"), value, valid_from, "valid_to"
    )


def fill_monthly_gaps(observations: DataFrame) -> DataFrame:
    """Forward-fill each series' monthly mean through the latest month of any series."""
    valid_obs = _drop_null_observations(observations)
    monthly_means = monthly.totals(valid_obs, SERIES).select(
        "source_id",
        "month",
        (F.col("total") / F.col("row_count")).alias("filled_value"),
    )
    latest_date = valid_obs.agg(F.max("period_date")).scalar()
    return forward_fill_months(monthly_means, ["source_id"], through=latest_date)


def reserve_accumulation(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute each holder's reserves, their 12- and 36-month changes, and its market share.

    Only the latest observation in each month is used, so duplicates are not double-counted.
    """
    reserve_sources = select_sources(catalog, "reserves")
    valid_obs = _drop_null_observations(
        prefilter_sources(observations, reserve_sources)
    ).withColumn("month", F.trunc("period_date", "month"))
    order_by = ["period_date", "ingested_at", "obs_value"]
    monthly_reserves = (
        get_latest_version(valid_obs, ["source_id", "month"], order_by)
        .join(reserve_sources, "source_id")
        .withColumn("reserves_tonnes", reserves_in_tonnes(F.col("obs_value")))
    )
    tonnes = F.col("reserves_tonnes")
    market_tonnes = F.col("market_tonnes")
    market_totals = monthly_reserves.groupBy("market_id", "month").agg(
        F.sum(tonnes).alias("market_tonnes")
    )
    return join_market(monthly_reserves, market_totals, ["month"], "inner").select(
        "source_id",
        "month",
        "market_id",
        tonnes,
        (tonnes - value_at_month_offset(tonnes, -12)).alias("change_12m_tonnes"),
        (tonnes - value_at_month_offset(tonnes, -36)).alias("change_36m_tonnes"),
        F.when(F.abs(market_tonnes) > EPSILON, tonnes / market_tonnes).alias(
            "market_share"
        ),
    )
