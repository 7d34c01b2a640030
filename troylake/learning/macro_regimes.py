"""Macro regimes: k-means over the standardized real rate, dollar index and yield of all markets.

Outlier months make k-means very sensitive to initialization, and restarts on the full data would
multiply the number of passes. Spark therefore first bins the points into a fixed grid, the restarts
run on the weighted cells, and only the best initialization is refined on all points. The result is
independent of how the rows are partitioned.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from troylake.functions.numbers import clip, has_variation
from troylake.plans.monthly import MACRO_DRIVERS

NUM_REGIMES = 4

# The grid has 41 cells per axis, finer near the mean: at most 68,921 cells in total.
_GRID_STEP, _GRID_REACH = 0.25, 20
_NUM_RESTARTS = 12
_MAX_PASSES = 1000
# A cluster with less than _REAL_SHARE of the months is treated as outliers. Prefer runs without
# such a cluster, provided they leave at most _UNEXPLAINED_SHARE of the variance unexplained.
_REAL_SHARE, _UNEXPLAINED_SHARE = 0.01, 0.5
# Stop iterating once less than this fraction of the points would be reassigned.
_CONVERGENCE_THRESHOLD = 0.005
_ROUNDING_DIGITS = 12

Centroids = list[list[float]]


class _KMeansResult(NamedTuple):
    cost: float
    smallest_share: float
    centres: np.ndarray


def fit(conditions: DataFrame, n_regimes: int = NUM_REGIMES) -> DataFrame:
    """Fit k-means and return one row per regime, with one entry per driver in each array column.

    ``mean`` and ``deviation`` are the standardization parameters. A month is assigned to the regime
    with the nearest ``anchor``, and ``centre`` is the mean of the months assigned to that regime.
    """
    stats = conditions.agg(
        F.array(*(F.avg(name) for name in MACRO_DRIVERS)),
        F.array(
            *(
                F.when(has_variation(F.min(n), F.max(n)), F.stddev_pop(n))
                for n in MACRO_DRIVERS
            )
        ),
    ).first()
    mean, deviation = (
        [_round_for_determinism(value or 0.0) for value in values] for values in stats
    )
    points = conditions.select(*_standardize(mean, deviation)).toDF(*MACRO_DRIVERS)

    initial_centroids = _init_centroids(points, n_regimes)
    anchors, centroids = (
        _refine_centroids(points, initial_centroids, n_regimes)
        if initial_centroids
        else ([], [])
    )
    vector_type = pa.list_(pa.float64())
    model = {
        "regime": pa.array(range(len(centroids)), pa.int32()),
        "mean": pa.array([mean] * len(centroids), vector_type),
        "deviation": pa.array([deviation] * len(centroids), vector_type),
        "anchor": pa.array(anchors, vector_type),
        "centre": pa.array(centroids, vector_type),
    }
    return conditions.sparkSession.createDataFrame(pa.table(model))


def assign(conditions: DataFrame, model: DataFrame) -> DataFrame:
    """Add each month's ``regime`` and its ``squared_distance`` to that regime's centroid."""
    regimes = sorted(model.collect())
    if not regimes:
        dtypes = {"regime": "int", "squared_distance": "double"}
        return conditions.withColumns(
            {n: F.lit(None).cast(dtype) for n, dtype in dtypes.items()}
        )
    point = _standardize(regimes[0]["mean"], regimes[0]["deviation"])
    distances = _squared_distances(point, [regime["centre"] for regime in regimes])
    return conditions.withColumn(
        "regime", _nearest_centroid(point, [regime["anchor"] for regime in regimes])
    ).withColumn("squared_distance", F.get(distances, "regime"))


def _round_for_determinism(value: float) -> float:
    """Round off the least significant digits, which depend on the order of a distributed sum."""
    return float(f"{value:.{_ROUNDING_DIGITS}g}")


def _standardize(mean: list[float], deviation: list[float]) -> list[Column]:
    return [
        (F.col(name) - mu) * (1 / sigma if sigma else 0.0)
        for name, mu, sigma in zip(MACRO_DRIVERS, mean, deviation)
    ]


def _squared_distances(point: list[Column], centroids: Centroids) -> Column:
    return F.array(
        *(sum((z - c) ** 2 for z, c in zip(point, centroid)) for centroid in centroids)
    )


def _nearest_centroid(point: list[Column], centroids: Centroids) -> Column:
    distances = _squared_distances(point, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _group_centroid() -> Column:
    return F.array(*(F.round(F.avg(name), _ROUNDING_DIGITS) for name in MACRO_DRIVERS))


def _init_centroids(points: DataFrame, n_regimes: int) -> Centroids:
    """Return the centroids of the best k-means++ run on the grid cells, weighted by point count."""
    cell_keys = [
        F.round(clip(F.asinh(name) / _GRID_STEP, _GRID_REACH)) for name in MACRO_DRIVERS
    ]
    grid = points.groupBy(*cell_keys).agg(
        _group_centroid().alias("centre"), F.count("*").alias("size")
    )
    cell_rows = sorted(grid.select("centre", "size").collect())
    if not cell_rows:
        return []
    cells, weights = (np.array(column, float) for column in zip(*cell_rows))
    rng = np.random.default_rng(0)
    runs = [
        _weighted_kmeans(cells, weights, n_regimes, rng, max_sq_distance)
        for max_sq_distance in (np.inf, 1.0)
        for _ in range(_NUM_RESTARTS)
    ]
    max_cost = _UNEXPLAINED_SHARE * weights @ (cells**2).sum(axis=1)
    preferred_runs = [
        run
        for run in runs
        if run.smallest_share >= _REAL_SHARE and run.cost <= max_cost
    ]
    return min(preferred_runs or runs, key=lambda run: run.cost).centres.tolist()


def _weighted_kmeans(
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_sq_distance: float,
) -> _KMeansResult:
    """Run weighted k-means once, capping k-means++ seeding distances at ``max_sq_distance``."""

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, seed_weights = np.empty((0, cells.shape[1])), weights
    while len(centroids) < k and seed_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * np.minimum(
            sq_distances(centroids).min(axis=1), max_sq_distance
        )
    for _ in range(_MAX_PASSES):
        labels, prev_centroids = sq_distances(centroids).argmin(axis=1), centroids
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(cells[m], axis=0, weights=weights[m]) for m in masks]
        )
        if np.array_equal(centroids, prev_centroids):
            smallest_share = min(weights[mask].sum() for mask in masks) / weights.sum()
            return _KMeansResult(
                _round_for_determinism(weights @ sq_distances(centroids).min(axis=1)),
                smallest_share,
                centroids,
            )
    raise RuntimeError(f"A start of k-means has not settled after {_MAX_PASSES} passes")


def _refine_centroids(
    points: DataFrame, centroids: Centroids, n_regimes: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm on all points and return the final anchors and their cluster means."""
    anchors = None
    for _ in range(_MAX_PASSES):
        clusters = _aggregate_by_nearest_centroid(
            points, centroids, anchors or centroids
        )
        means = [cluster.centre for cluster in clusters]
        splittable = [
            cluster for cluster in clusters if cluster.lowest != cluster.highest
        ]
        reassigned_share = sum(cluster.moved for cluster in clusters) / sum(
            cluster.size for cluster in clusters
        )
        if len(clusters) < n_regimes and splittable:
            # A regime is empty: reseed the largest splittable cluster from two of its own points.
            largest = max(splittable, key=lambda cluster: cluster.size)
            means.remove(largest.centre)
            anchors = None
            centroids = [*means, largest.lowest, largest.highest]
        elif len(clusters) < len(centroids):
            anchors, centroids = None, means
        elif anchors and reassigned_share < _CONVERGENCE_THRESHOLD:
            return anchors, centroids
        else:
            anchors, centroids = centroids, means
    raise RuntimeError(f"The regimes have not settled after {_MAX_PASSES} passes")


def _aggregate_by_nearest_centroid(
    points: DataFrame, centroids: Centroids, prev_centroids: Centroids
) -> list[Row]:
    """Return one row per non-empty cluster, counting points reassigned since ``prev_centroids``."""
    point = [F.col(name) for name in MACRO_DRIVERS]
    return sorted(
        points.withColumns(
            {
                "regime": _nearest_centroid(point, centroids),
                "was": _nearest_centroid(point, prev_centroids),
            }
        )
        .groupBy("regime")
        .agg(
            _group_centroid().alias("centre"),
            F.count("*").alias("size"),
            F.count_if(F.col("regime") != F.col("was")).alias("moved"),
            F.min(F.array(*point)).alias("lowest"),
            F.max(F.array(*point)).alias("highest"),
        )
        .collect()
    )
