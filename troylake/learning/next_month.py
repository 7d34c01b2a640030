"""Models for the direction and level of next month's price, trained across all instruments.

Both are linear in ``FEATURES``. A fitted model is a small table of ``term, coefficient`` rows, so
it can be stored and inspected like any other table, and scoring is plain column arithmetic.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.functions.dates import within
from troylake.functions.numbers import DECIMALS, EPSILON, clip
from troylake.operators.months import value_at_month_offset
from troylake.operators.series import drop_nulls

# Models train on earlier months and score from this month onward. The last training label uses this
# month's price, so no later data leaks into training.
FIRST_SCORED_MONTH = date(2023, 12, 1)

FEATURES = ("momentum_1m", "momentum_12m", "closing_gap", "rate_move")
INTERVAL_QUANTILES = (0.1, 0.9)
# The prediction interval is calibrated on all training residuals, weighted with this half-life.
HALF_LIFE_MONTHS = 24
# Densely quoted months are more predictive, so months with at least 1, 2, 4, 8 and 16 quoted days
# are bucketed and calibrated separately. Each bucket's interval is shrunk toward the pooled
# interval, which has the weight of POOLED_WEIGHT recent residuals.
DENSITY_BUCKETS = (1, 2, 4, 8, 16)
POOLED_WEIGHT = 100
_WEIGHT_SCALE = 2**16

# Clip log returns to limit the influence of data errors such as a misplaced decimal point.
_LARGE_MOVE_THRESHOLD = 0.15
_RIDGE_PENALTY = 1e-4


def examples(returns: DataFrame) -> DataFrame:
    """Build point-in-time ``FEATURES`` and next month's price for every month with a return.

    ``closing_gap`` is the log ratio of the month's last price, which is where the next month
    starts, to its mean price.
    """
    price = F.col("avg_price")
    features = (
        clip(F.log1p("return_1m"), _LARGE_MOVE_THRESHOLD),
        clip(F.log1p("return_12m"), 4 * _LARGE_MOVE_THRESHOLD),
        clip(F.log(F.col("last_price") / price), _LARGE_MOVE_THRESHOLD),
        clip(F.col("rate_change"), 1.0),
    )
    return (
        drop_nulls(
            returns.withColumn("next_price", value_at_month_offset(price, 1)),
            "return_1m",
        )
        .withColumns(dict(zip(FEATURES, features, strict=True)))
        .select("source_id", "month", price, "next_price", "quoted_days", *FEATURES)
        .fillna(0.0, list(FEATURES))
    )


def fit_direction(
    examples: DataFrame, cutoff_month: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Fit a logistic regression for a price increase on the months before ``cutoff_month``."""
    train_df = _select_training_rows(examples, cutoff_month)
    coefficients = _fit_coefficients(
        LogisticRegression(regParam=_RIDGE_PENALTY),
        train_df,
        _price_increased().cast("double"),
    )
    return _coefficients_to_df(examples.sparkSession, coefficients)


def predict_direction(
    examples: DataFrame, model: DataFrame, cutoff_month: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Return the probability of a price increase and the actual outcome for each scored month."""
    probability = 1 / (1 + F.exp(-_linear_predictor(dict(model.collect()))))
    return examples.where(within(F.col("month"), cutoff_month)).select(
        "source_id",
        "month",
        _price_increased().alias("went_up"),
        probability.alias("up_probability"),
    )


def fit_forecast(
    examples: DataFrame, cutoff_month: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Fit a linear regression of the next log return, plus residual quantiles for the interval."""
    train_df = _select_training_rows(examples, cutoff_month)
    log_return = F.log(F.col("next_price") / F.col("avg_price"))
    coefficients = _fit_coefficients(
        LinearRegression(regParam=_RIDGE_PENALTY),
        train_df,
        clip(log_return, _LARGE_MOVE_THRESHOLD),
    )
    return _coefficients_to_df(
        examples.sparkSession,
        coefficients
        | _compute_error_quantiles(
            train_df, log_return - _linear_predictor(coefficients)
        ),
    )


def predict_price(
    examples: DataFrame, model: DataFrame, cutoff_month: date = FIRST_SCORED_MONTH
) -> DataFrame:
    """Forecast next month's mean price for each scored month, with an 80% prediction interval."""
    coefficients = dict(model.collect())
    price = F.col("avg_price")
    log_return = _linear_predictor(coefficients)

    def interval_bound(side: str) -> Column:
        margin = _lookup_by_density(
            [coefficients[f"{side}_margin_{days}"] for days in DENSITY_BUCKETS]
        )
        return (price * F.exp(log_return + margin)).alias(f"{side}_price")

    forecast = (price * F.exp(log_return)).alias("forecast_price")
    return examples.where(within(F.col("month"), cutoff_month)).select(
        "source_id",
        "month",
        price,
        "next_price",
        forecast,
        interval_bound("lower"),
        interval_bound("upper"),
    )


def _compute_error_quantiles(train_df: DataFrame, residual: Column) -> dict[str, float]:
    """Compute the ``INTERVAL_QUANTILES`` of the recency-weighted residuals per density bucket."""
    last_month = F.lit(train_df.agg(F.max("month")).first()[0]).cast("date")
    age = F.months_between(last_month, "month")
    weight = F.ceil(_WEIGHT_SCALE * 0.5 ** (age / HALF_LIFE_MONTHS))
    # Summing integer weights per basis point bounds the percentile's input size and makes it
    # deterministic.
    binned_residual = F.round(clip(residual, 3.0), 4).alias("miss")
    rows = (
        train_df.groupBy(
            _lookup_by_density(DENSITY_BUCKETS).alias("days"), binned_residual
        )
        .agg(F.sum(weight).alias("weight"))
        .rollup("days")
        .agg(
            F.percentile("miss", list(INTERVAL_QUANTILES), F.col("weight")),
            F.sum("weight") / _WEIGHT_SCALE,
        )
        .collect()
    )
    bucket_stats = defaultdict(
        lambda: ((0.0, 0.0), 0.0), {days: stats for days, *stats in rows}
    )
    margins = {}
    pooled_quantiles = bucket_stats[None][0]
    for days in DENSITY_BUCKETS:
        bucket_quantiles, bucket_weight = bucket_stats[days]
        low, high = np.average(
            [bucket_quantiles, pooled_quantiles],
            axis=0,
            weights=[bucket_weight, POOLED_WEIGHT],
        ).tolist()
        margins |= {
            f"lower_margin_{days}": min(low, 0.0),
            f"upper_margin_{days}": max(high, 0.0),
        }
    return margins


def _lookup_by_density(values: Sequence[float]) -> Column:
    """Select the value for the highest ``DENSITY_BUCKETS`` threshold that ``quoted_days`` meets."""
    bucket_index = sum(
        (F.col("quoted_days") >= days).cast("int") for days in DENSITY_BUCKETS
    )
    return F.element_at(F.lit(list(values)), bucket_index)


def _price_increased() -> Column:
    return F.col("next_price") / F.col("avg_price") - 1 > EPSILON


def _select_training_rows(examples: DataFrame, cutoff_month: date) -> DataFrame:
    return drop_nulls(
        examples.where(~within(F.col("month"), cutoff_month)), "next_price"
    )


def _fit_coefficients(
    estimator: LogisticRegression | LinearRegression, train_df: DataFrame, label: Column
) -> dict[str, float]:
    """Fit ``estimator`` and return its coefficients by term, or all zeros if ``train_df`` is empty.

    Coefficients are rounded so that reruns are reproducible regardless of task completion order.
    """
    terms = ("intercept", *FEATURES)
    if train_df.isEmpty():
        return dict.fromkeys(terms, 0.0)
    features = array_to_vector(F.array(*FEATURES))
    model = estimator.fit(
        train_df.select(features.alias("features"), label.alias("label"))
    )
    values = (model.intercept, *model.coefficients.toArray())
    return {
        term: round(float(value), DECIMALS)
        for term, value in zip(terms, values, strict=True)
    }


def _linear_predictor(coefficients: Mapping[str, float]) -> Column:
    return sum(
        (F.col(name) * coefficients[name] for name in FEATURES),
        F.lit(coefficients["intercept"]),
    )


def _coefficients_to_df(
    spark: SparkSession, coefficients: Mapping[str, float]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"term": [*coefficients], "coefficient": [*coefficients.values()]})
    )
