"""Exact top-k inner-product search as a Voronoi kNN join.

Follows Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).
Queries and candidates are assigned to the cell of their nearest pivot. Per-cell statistics bound
the distance to a query's k nearest neighbours, so a candidate is replicated only to query groups
whose top k could include it. Each tile of queries and candidates is scored by a matrix product.

The inner product is not a metric, so the bounds are computed on the unit sphere: candidates are
scaled by the largest norm and padded to unit length with an extra component, and queries are
normalized. A smaller distance then means a higher score. The scores themselves are exact integers.
Pruning depends on the data; unclustered high-dimensional vectors are replicated to every group.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from troylake.llm.arrays import to_numpy_columns, unpack_lists
from troylake.llm.execution import (
    Columns,
    Workspace,
    persist_result,
    map_batches,
    to_single_batch,
)
from troylake.runtime.sizing import get_task_count

_FLOAT_TOLERANCE = 1e-6
_MAX_BATCH_SCORES = 2**20
_MIN_SHARD_SIZE = 64


@dataclass(frozen=True)
class TilingConfig:
    """Pivot count and tile dimensions. These bound memory usage and do not affect results."""

    pivots: int = 256
    queries: int = 4096
    candidates: int = 16384


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each ``embedding`` component to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.where(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform(values, lambda x: F.floor(scale * x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs must have the output schema of :func:`quantize`. Self-matches (same id) are
    excluded, and ties are broken by the smaller id. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. The result is empty if either input is empty.
    Raises ``OverflowError`` if the scores could overflow 64 bits.
    """
    spark = candidates.sparkSession
    with Workspace(spark) as workspace:
        queries, candidates = (
            workspace.materialize(_with_norm(df)) for df in (queries, candidates)
        )
        n_queries, query_dim, query_norm = _collect_vector_stats(queries)
        n_candidates, candidate_dim, candidate_norm = _collect_vector_stats(candidates)
        if not n_queries or not n_candidates:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score long"
            )
        if query_norm * candidate_norm >= 2**62:
            raise OverflowError(
                "The scores may not fit 64 bits; quantize with a smaller scale"
            )

        transform = _SphericalTransform(max(candidate_dim, query_dim), candidate_norm)
        sample_df = (
            candidates.orderBy(F.xxhash64("vec_id"))
            .limit(tiling.pivots)
            .select("vector")
        )
        pivots = np.unique(
            transform.candidates(to_single_batch(sample_df.toArrow())["vector"]), axis=0
        )
        queries = workspace.materialize(
            _assign_cells(queries, transform.queries, pivots)
        )
        candidates = workspace.materialize(
            _assign_cells(candidates, transform.candidates, pivots)
        )
        query_routes, candidate_routes = _route_queries(
            queries, candidates, pivots, k, tiling
        )

        parallelism = min(
            get_task_count(spark), math.ceil(n_candidates / _MIN_SHARD_SIZE)
        )
        shards = max(math.ceil(n_candidates / tiling.candidates), parallelism)
        # Matrix products are much faster on doubles than on integers, and exact below 2 ** 53.
        dtype = np.float64 if query_norm * candidate_norm < 2**52 else np.int64

        def score_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return _search_tile(
                to_single_batch(query_table),
                to_single_batch(candidate_table),
                k,
                transform.size,
                dtype,
            )

        scored_df = (
            _group_queries_by_tile(queries, query_routes, shards)
            .cogroup(_tiled_candidates(candidates, candidate_routes, shards))
            .applyInArrow(score_tile, "query_id long, vec_id long, score long")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = scored_df.withColumn("rank", F.row_number().over(rank_window))
        return persist_result(
            ranked_df.where(F.col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


@dataclass(frozen=True)
class _SphericalTransform:
    """Maps vectors of up to ``size`` dimensions to the unit sphere, where closer scores higher."""

    size: int
    largest_norm: float

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.size + 1, np.float64) / max(
            self.largest_norm, 1
        )
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.size + 1, np.float64)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _to_matrix(vectors: pa.Array, size: int, kind: type) -> np.ndarray:
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros((len(vectors), size), kind)
    matrix[np.arange(size) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _with_norm(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    deduplicated_df = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduplicated_df.withColumn("norm", F.sqrt(squared_norm))


def _collect_vector_stats(vectors: DataFrame) -> tuple[int, int, float]:
    return tuple(
        vectors.agg(F.count("*"), F.max(F.size("vector")), F.max("norm")).first()
    )


def _assign_cells(
    vectors: DataFrame, transform: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add the ``cell`` of each vector's nearest pivot and the ``distance`` to that pivot."""

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        distances = _pairwise_distances(transform(batch["vector"]), pivots)
        nearest = {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], **nearest}

    schema = "vec_id long, vector array<long>, cell long, distance double"
    return map_batches(vectors, assign_batch, schema)


def _route_queries(
    queries: DataFrame,
    candidates: DataFrame,
    pivots: np.ndarray,
    k: int,
    tiling: TilingConfig,
) -> tuple[DataFrame, DataFrame]:
    """Build the routing tables that map query cells and candidate cells to each ``group``.

    A candidate is routed to a group if it is at least ``reach`` from its own pivot. Both tables
    include the group's number of ``slices`` and have at most one row per pair of pivots.
    """
    radius = F.max("distance").alias("radius")
    cell_stats_df = queries.groupBy("cell").agg(F.count("*").alias("n"), radius)
    query_cells, counts, radii = to_numpy_columns(
        cell_stats_df.toArrow(), "cell", "n", "radius"
    )
    # Keep k + 1 candidates per cell, since one of them may be the query itself.
    rank = (
        F.row_number()
        .over(Window.partitionBy("cell").orderBy("distance"))
        .alias("place")
    )
    nearest_df = candidates.select("cell", "distance", rank).where(
        F.col("place") <= k + 1
    )
    candidate_cells, distances = to_numpy_columns(
        nearest_df.toArrow(), "cell", "distance"
    )

    pivot_distances = _pairwise_distances(pivots[query_cells], pivots)
    upper_bounds = np.sort(
        radii[:, None] + pivot_distances[:, candidate_cells] + distances, axis=1
    )
    knn_bound = upper_bounds[:, : k + 1].max(axis=1)
    lower_bounds = pivot_distances - (radii + knn_bound)[:, None] - _FLOAT_TOLERANCE

    group_ids = _group_nearby_cells(
        pivot_distances[:, query_cells], counts, tiling.queries
    )
    slice_counts = np.ceil(np.bincount(group_ids, counts) / tiling.queries).astype(
        np.int64
    )
    group_lower_bounds = np.full((len(slice_counts), len(pivots)), np.inf)
    np.minimum.at(group_lower_bounds, group_ids, lower_bounds)
    route_groups, route_cells = np.indices(group_lower_bounds.shape).reshape(2, -1)
    query_routes = {
        "cell": query_cells,
        "group": group_ids,
        "slices": slice_counts[group_ids],
    }
    candidate_routes = {
        "cell": route_cells,
        "group": route_groups,
        "slices": slice_counts[route_groups],
    }
    candidate_routes["reach"] = group_lower_bounds.ravel()
    spark = queries.sparkSession
    return spark.createDataFrame(pa.table(query_routes)), spark.createDataFrame(
        pa.table(candidate_routes)
    )


def _group_nearby_cells(
    distances: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily fill each group with the cells nearest to the largest unassigned cell."""
    group_ids = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        nearby = unassigned[
            np.argsort(distances[unassigned[counts[unassigned].argmax()], unassigned])
        ]
        n_cells = np.searchsorted(np.cumsum(counts[nearby]), capacity, "right")
        group_ids[nearby[: max(n_cells, 1)]] = group_ids.max() + 1
    return group_ids


def _explode_partition_ids(n_partitions: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n_partitions - 1))


def _hash_partition_id(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), n_partitions)


def _group_by_tile(df: DataFrame, query_slice: Column, shard: Column) -> GroupedData:
    """Group by tile. Slices and shards hash the id, so cells of duplicate vectors are split too."""
    tile_keys = "group", query_slice.alias("slice"), shard.alias("shard")
    return df.select(*tile_keys, "vec_id", "vector").groupBy("group", "slice", "shard")


def _group_queries_by_tile(
    queries: DataFrame, query_routes: DataFrame, shards: int
) -> GroupedData:
    routed_df = queries.join(F.broadcast(query_routes), "cell")
    return _group_by_tile(
        routed_df,
        _hash_partition_id(F.col("slices")),
        _explode_partition_ids(F.lit(shards)),
    )


def _tiled_candidates(
    candidates: DataFrame, needs: DataFrame, shards: int
) -> GroupedData:
    routed_df = candidates.join(F.broadcast(needs), "cell").where(
        F.col("distance") >= F.col("reach")
    )
    return _group_by_tile(
        routed_df,
        _explode_partition_ids(F.col("slices")),
        _hash_partition_id(F.lit(shards)),
    )


def _search_tile(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int, size: int, kind: type
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        candidate_matrix = _to_matrix(candidates["vector"], size, kind)
        batch_size = max(_MAX_BATCH_SCORES // len(ids), 1)
        top_n = min(k + 1, len(ids))
        for start in range(0, queries.num_rows, batch_size):
            batch = queries.slice(start, batch_size)
            scores = _to_matrix(batch["vector"], size, kind) @ candidate_matrix.T
            rows, columns = np.nonzero(_top_k_mask(scores, top_n))
            top_scores = scores[rows, columns].astype(np.int64)
            results.append(
                np.stack([batch["vec_id"].to_numpy()[rows], ids[columns], top_scores])
            )
    query_ids, ids, scores = np.hstack(results)
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores}).filter(
        query_ids != ids
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
