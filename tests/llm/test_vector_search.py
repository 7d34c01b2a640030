import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import table
from troylake.llm import vector_search
from troylake.llm.vector_search import TilingConfig, quantize, top_inner_products

SMALL_TILES = TilingConfig(pivots=24, queries=16, candidates=200)


def run_search(spark, rows, k=5):
    vectors_df = quantize(table(spark, rows, "vec_id long, embedding array<double>"))
    result_df = top_inner_products(
        vectors_df.where(F.col("vec_id") % 5 == 0), vectors_df, k, SMALL_TILES
    )
    return sorted(map(tuple, result_df.collect()))


def brute_force_top_k(rows, k=5):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], v))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def make_clustered_vectors(count=600):
    rng = np.random.default_rng(0)
    points = np.vstack([np.eye(3), -np.eye(3)])[rng.integers(6, size=count)]
    points = points + rng.normal(0, 0.05, points.shape)
    return list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )


def make_skewed_vectors():
    """Generate vectors with widely varying norms, where a third of the rows share one vector."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 4)) * rng.lognormal(size=(300, 1))
    points[::3] = [3, 3, 3, 3]
    return list(enumerate(points.tolist(), -100))


EDGE_CASE_VECTORS = [
    (0, [0.0, 0.0]),
    (1, None),
    (2, [1.0, None]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
]
EDGE_CASE_VECTORS += [
    (5, [-0.001, 1.0]),
    (5, [-0.001, 1.0]),
    (6, [1.0]),
    (7, []),
    (None, [1.0, 1.0]),
]
HIGH_PRECISION_VECTORS = [
    (0, [2.0**21, 1 / 256]),
    (1, [2.0**21, 0.0]),
    (2, [2.0**21, 1 / 256]),
]


@pytest.mark.parametrize(
    "rows",
    [
        make_skewed_vectors(),
        EDGE_CASE_VECTORS,
        HIGH_PRECISION_VECTORS,
        [(0, [1.0])],
        [],
    ],
    ids=["uneven", "odd", "huge", "alone", "empty"],
)
def test_search_matches_brute_force(strained, rows):
    assert run_search(strained, rows) == list(brute_force_top_k(rows))


def test_clustered_candidates_are_replicated_only_to_nearby_groups(spark, monkeypatch):
    original_tiled_candidates = vector_search._tiled_candidates
    candidate_counts = []

    def spy_tiled_candidates(candidates, group_requirements, shards):
        tiles = original_tiled_candidates(candidates, group_requirements, shards)
        candidate_counts.extend(
            tiles.count().groupBy("group", "slice").sum("count").collect()
        )
        return tiles

    monkeypatch.setattr(vector_search, "_tiled_candidates", spy_tiled_candidates)
    assert run_search(spark, make_clustered_vectors()) == list(
        brute_force_top_k(make_clustered_vectors())
    )
    assert np.mean([count for _, _, count in candidate_counts]) < 0.5 * len(
        make_clustered_vectors()
    )


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(OverflowError):
        run_search(spark, [(0, [1e9]), (1, [1e9])])
