"""Pairwise correlations between the series in a group, computed as a blocked matrix product.

A self-join would shuffle one row per pair and period. Instead, each series is shuffled as a single
vector, a group's vectors are hash-partitioned into blocks of about ``BLOCK_SIZE``, and each pair of
blocks forms a *tile* that one task multiplies. A task holds at most two blocks regardless of group
size, and every pair of series belongs to exactly one tile.

The input has the columns ``group, group_size, series, period, value``. ``group_size`` is an upper
bound on the number of series in the group, and ``period`` is an integer.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.numbers import EPSILON
from troylake.runtime.session import register_pickle_by_value
from troylake.runtime.sizing import get_task_count

BLOCK_SIZE = 384

# Below this ratio of variance to sum of squares, cancellation has lost too much precision.
_MIN_STABLE_VARIANCE_RATIO = 1e-4


def compute_pairwise_correlations(
    df: DataFrame, min_periods: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``group, series_a, series_b, periods, correlation`` for each pair of series.

    Pairs need at least ``min_periods`` common periods, and ``series_a`` is the name that sorts
    first. The correlation uses only the common periods, and is null if either series is constant
    over them.
    """

    def compute_tile_correlations(tile: pa.Table) -> pa.Table:
        a, b, periods, correlation = _correlate_tile(tile, min_periods)
        return pa.table(
            {
                "group": tile["group"].take(a),
                "one": tile["series"].take(a),
                "other": tile["series"].take(b),
                "periods": periods,
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    group_type = df.schema["group"].dataType.simpleString()
    schema = f"`group` {group_type}, one string, other string, periods int, correlation double"
    return _map_tiles(
        df, min_periods, block_size, compute_tile_correlations, schema
    ).select(
        "group",
        F.least("one", "other").alias("series_a"),
        F.greatest("one", "other").alias("series_b"),
        "periods",
        "correlation",
    )


def find_correlation_edges(
    df: DataFrame,
    min_periods: int,
    min_correlation: float,
    decimals: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``node, neighbour`` edges connecting series correlated at least ``min_correlation``.

    Each tile emits only a spanning forest, which preserves the connected components while keeping
    the edge count linear in the number of series rather than the number of pairs.
    """

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("series")
        a, b, _, correlation = _correlate_tile(tile, min_periods)
        is_edge = np.round(correlation, decimals) >= min_correlation
        roots = _label_components(tile.num_rows, a[is_edge], b[is_edge])
        non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
        names = tile["series"]
        return pa.table(
            {"node": names.take(non_roots), "neighbour": names.take(roots[non_roots])}
        )

    return _map_tiles(
        df,
        min_periods,
        block_size,
        build_spanning_forest,
        "node string, neighbour string",
    )


def _map_tiles(
    df: DataFrame,
    min_periods: int,
    block_size: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    register_pickle_by_value()
    n_blocks = F.ceil(F.col("group_size") / block_size)
    tile_keys = ["group", "low_block", "high_block"]
    return (
        df.groupBy("series", "group", "group_size")
        .agg(F.collect_list(F.struct("period", "value")).alias("points"))
        .where(F.size("points") >= min_periods)
        .withColumn("block", F.pmod(F.xxhash64("series"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select(
            "group",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
            "block",
            "series",
            "points",
        )
        .repartition(get_task_count(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(func, schema)
    )


def _correlate_tile(tile: pa.Table, min_periods: int) -> tuple[np.ndarray, ...]:
    """Return each pair's row indices, common period count and correlation (NaN if undefined)."""
    values = _to_matrix(tile["points"].combine_chunks())
    present = (~np.isnan(values)).astype(float)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))

    block_ids = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    overlap_counts = present[left] @ present[right].T
    has_min_periods = overlap_counts >= min_periods
    pair_idx = np.nonzero(
        np.triu(has_min_periods, 1) if low_block == high_block else has_min_periods
    )
    a = left[pair_idx[0]]
    b = right[pair_idx[1]]
    n = overlap_counts[pair_idx]

    def pairwise_dot(left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        return (left_values[left] @ right_values[right].T)[pair_idx]

    sum_a = pairwise_dot(centred, present)
    sum_b = pairwise_dot(present, centred)
    sum_sq_a = pairwise_dot(centred**2, present)
    sum_sq_b = pairwise_dot(present, centred**2)
    m2_a = sum_sq_a - sum_a**2 / n
    m2_b = sum_sq_b - sum_b**2 / n
    comoment = pairwise_dot(centred, centred) - sum_a * sum_b / n
    with np.errstate(all="ignore"):
        correlation = comoment / np.sqrt(m2_a * m2_b)

    tolerance = n * EPSILON**2
    unstable_idx = np.flatnonzero(
        (m2_a <= tolerance + _MIN_STABLE_VARIANCE_RATIO * sum_sq_a)
        | (m2_b <= tolerance + _MIN_STABLE_VARIANCE_RATIO * sum_sq_b)
    )
    for start in range(0, len(unstable_idx), len(values)):
        batch = unstable_idx[start : start + len(values)]
        correlation[batch] = _correlate_rows(values[a[batch]], values[b[batch]])
    return a, b, n.astype(np.int32), correlation


def _to_matrix(points: pa.ListArray) -> np.ndarray:
    """Pivot the points into a series-by-period matrix, with NaN for missing values."""
    entries = points.flatten()
    periods, column_idx = np.unique(
        entries.field("period").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(points), len(periods)), np.nan)
    matrix[pc.list_parent_indices(points).to_numpy(), column_idx] = entries.field(
        "value"
    ).to_numpy()
    return matrix


def _correlate_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate row pairs, centring each on its common periods. Slower but numerically stable."""
    missing = np.isnan(x) | np.isnan(y)
    x, y = (np.ma.array(values, mask=missing) for values in (x, y))
    both_vary = ((x.ptp(axis=1) >= EPSILON) & (y.ptp(axis=1) >= EPSILON)).filled(False)
    x, y = (
        (values - values.mean(axis=1, keepdims=True)).filled(0.0) for values in (x, y)
    )
    with np.errstate(all="ignore"):
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return np.where(both_vary, correlation, np.nan)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given the edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
