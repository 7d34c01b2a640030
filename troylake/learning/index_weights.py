"""Fit per-market index weights that best predict a price increase over the next 12 months.

The objective is quadratic, so each market's examples aggregate to a small second-moment matrix.
Only that matrix is sent to Python, regardless of how many instruments the market has.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.numbers import EPSILON
from troylake.operators.months import value_at_month_offset
from troylake.operators.series import drop_nulls
from troylake.plans.marts import SCORE_COMPONENTS, IndexWeights
from troylake.runtime.session import register_pickle_by_value

MIN_EXAMPLES = 24
_FIT_OUTPUT_COLUMNS = (
    *(f"{name}_weight" for name in IndexWeights._fields),
    "objective",
    "default_objective",
)


def fitted_index_weights(
    scores: DataFrame, prices: DataFrame, reg_param: float = 0.01
) -> DataFrame:
    """Return non-negative weights that sum to 1, with the fitted and default objective values.

    The objective is the mean squared error of the weighted components against a binary
    price-increase label, plus ``reg_param`` times the squared distance from the default weights.
    """
    increased = (
        value_at_month_offset("avg_price", 12) / F.col("avg_price") - 1 > EPSILON
    )
    labels = prices.select(
        "source_id", "month", "market_id", increased.cast("double").alias("label")
    )
    terms = [*SCORE_COMPONENTS, "label"]
    default_weights = np.array(IndexWeights())
    mean_products = F.array(*(F.avg(F.col(a) * F.col(b)) for a in terms for b in terms))
    market_stats = (
        scores.join(drop_nulls(labels, "label"), ["source_id", "month"])
        .groupBy("market_id")
        .agg(F.count("*").alias("example_count"), mean_products.alias("products"))
        .where(F.col("example_count") >= MIN_EXAMPLES)
    )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moments = (
                batch["products"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(terms), len(terms))
            )
            solutions = _minimize_on_simplex(moments, default_weights, reg_param)
            yield pa.record_batch(
                [batch["market_id"], batch["example_count"], *solutions.T],
                ["market_id", "example_count", *_FIT_OUTPUT_COLUMNS],
            )

    register_pickle_by_value()
    fit_schema = ", ".join(f"{name} double" for name in _FIT_OUTPUT_COLUMNS)
    return market_stats.mapInArrow(
        fit_batches, f"market_id bigint, example_count bigint, {fit_schema}"
    )


def _minimize_on_simplex(
    moments: np.ndarray, default_weights: np.ndarray, reg_param: float
) -> np.ndarray:
    """Minimize the objective over the probability simplex for each market.

    The minimum lies in the interior of one face, so solve on every face and keep the best feasible
    solution.
    """
    n_markets = len(moments)
    n_weights = len(default_weights)
    quadratic = moments[:, :n_weights, :n_weights] + reg_param * np.eye(n_weights)
    linear = moments[:, :n_weights, n_weights] + reg_param * default_weights
    constant = (
        moments[:, n_weights, n_weights] + reg_param * default_weights @ default_weights
    )

    def objective(w: np.ndarray) -> np.ndarray:
        return (
            np.einsum("mi,mij,mj->m", w, quadratic, w)
            - 2 * (linear * w).sum(axis=1)
            + constant
        )

    best_weights = np.tile(default_weights, (n_markets, 1))
    default_objective = objective(best_weights)
    faces = (
        list(face)
        for n in range(1, n_weights + 1)
        for face in combinations(range(n_weights), n)
    )
    for face in faces:
        inverse = np.linalg.inv(quadratic[:, face][:, :, face])
        unconstrained = np.einsum("mij,mj->mi", inverse, linear[:, face])
        direction = inverse.sum(axis=2)
        lagrange_multiplier = (1 - unconstrained.sum(axis=1)) / direction.sum(axis=1)
        candidate = np.zeros((n_markets, n_weights))
        candidate[:, face] = unconstrained + direction * lagrange_multiplier[:, None]
        is_better = (candidate >= 0).all(axis=1) & (
            objective(candidate) < objective(best_weights)
        )
        best_weights[is_better] = candidate[is_better]
    return np.column_stack([best_weights, objective(best_weights), default_objective])
