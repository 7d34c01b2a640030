"""Estimate each instrument's fair value by regressing its price on the macro drivers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.numbers import EPSILON, percent_change
from troylake.learning.histories import fit_per_instrument, build_histories
from troylake.operators.series import drop_nulls
from troylake.plans import monthly
from troylake.plans.catalog import join_market
from troylake.plans.monthly import MACRO_DRIVERS
from troylake.schemas import QUOTES

# The premium is only meaningful when the fair value exceeds one cent.
MIN_FAIR_VALUE = 0.01


def build_examples(
    catalog: DataFrame, quotes: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each instrument's monthly price for the months that have all ``MACRO_DRIVERS``."""
    totals = monthly.totals(drop_nulls(quotes, "quote_date"), QUOTES)
    prices = monthly.compute_instrument_prices(totals, catalog)
    drivers = monthly.macro_conditions(catalog, totals, observations)
    return join_market(prices, drivers, ["month"], "inner").select(
        "source_id", "month", "avg_price", *MACRO_DRIVERS
    )


def fit(examples: DataFrame) -> DataFrame:
    """Return the least-squares coefficients per instrument and the means used for centering."""
    histories = build_histories(examples, ["avg_price", *MACRO_DRIVERS])
    param_names = [
        f"{prefix}_{name}" for prefix in ("mean", "slope") for name in MACRO_DRIVERS
    ]
    return fit_per_instrument(
        histories, _fit_least_squares, ["mean_price", *param_names]
    )


def predict(examples: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Compute each month's fair value and the price's percentage premium over it."""
    effects = (
        F.col(f"slope_{d}") * (F.col(d) - F.col(f"mean_{d}")) for d in MACRO_DRIVERS
    )
    price = F.col("gold_price_usd")
    fair_value = F.col("fair_value_usd")
    return (
        examples.join(coefficients, "source_id")
        .select(
            "source_id",
            F.col("month").alias("market_month"),
            F.col("avg_price").alias("gold_price_usd"),
            sum(effects, F.col("mean_price")).alias("fair_value_usd"),
        )
        .withColumn(
            "premium_pct",
            F.when(fair_value > MIN_FAIR_VALUE, percent_change(price, fair_value)),
        )
    )


def _fit_least_squares(months: np.ndarray) -> np.ndarray:
    """Return the column means followed by the slopes.

    Constant drivers get a slope of 0; collinear drivers share their effect (minimum-norm solution).
    """
    means = months.mean(axis=0)
    price = months[:, 0] - means[0]
    drivers = months[:, 1:] - means[1:]
    is_varying = np.ptp(drivers, axis=0) > EPSILON * np.abs(months[:, 1:]).max(axis=0)
    scale = np.where(is_varying, drivers.std(axis=0), np.inf)
    slopes = np.linalg.lstsq(drivers / scale, price, rcond=EPSILON)[0] / scale
    return np.concatenate([means, slopes])
