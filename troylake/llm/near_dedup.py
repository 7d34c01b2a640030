"""Near-duplicate clustering with weighted MinHash LSH over TF-IDF shingles.

Documents that share a signature band are candidates. Candidates whose exact weighted Jaccard
similarity meets the threshold are joined by an edge, and each connected component is a cluster.

The more copies a text has, the lower the IDF of its shingles, while shingles introduced by an edit
keep a high IDF. To compensate, the mean weight of the shingles that differ between two texts is
capped at the mean weight of their common shingles. The similarity is then at least the Jaccard
similarity of the raw counts, regardless of cluster size.

Buckets are never truncated or expanded into all pairs:

1. Documents with identical vectors are collapsed to one representative.
2. Every member of a bucket is compared with the bucket's pivot. This resolves groups of near
   duplicates of any size in linear time.
3. If a bucket still spans several clusters, members outside the largest are compared with all other
   members, in bounded-size tiles that emit only the edges that merge two clusters. Heavily
   overlapping buckets are merged first.

Text is lowercased and split into words on ASCII whitespace. A text shorter than one shingle matches
only texts with the same words, so null and empty texts form one cluster. For duplicate and null
ids, see :func:`troylake.llm.documents.deduplicate_by_id`. Empty input produces an empty result.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    to_numpy_columns,
    lengths_to_offsets,
    pack_lists,
    run_start_mask,
    run_offsets,
    unpack_lists,
)
from troylake.llm.counting import BlockedCorpus, BlockCounts
from troylake.llm.documents import doc_id, deduplicate_by_id, sanitize_text
from troylake.llm.execution import Columns, Workspace, persist_result, map_groups
from troylake.llm.weighted_minhash import (
    WeightedSampler,
    compute_smoothed_idf,
    compute_capped_tf_idf,
    extract_shingles,
)
from troylake.operators.components import find_connected_components

_FLOAT_TOLERANCE = 1e-9
_BATCH_VECTORS = 64
_PROFILE_SCHEMA = (
    "doc_id long, digest binary, weight double, length long, shared long, size long,"
    " shingles array<long>, counts array<int>, idf array<double>, buckets array<long>"
)


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 14,000 for a pair whose sampled vectors
    are exactly at the threshold. Each side of a tile holds about ``tile_shingles`` shingles; this
    setting does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 5
    seed: int = 0
    tile_shingles: int = 2**16

    @property
    def least(self) -> float:
        """The similarity threshold minus a tolerance for floating-point rounding error."""
        return self.threshold - _FLOAT_TOLERANCE


def cluster_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id, class_id, class_size, kept`` per document.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and only that document is ``kept``.
    """
    texts = deduplicate_by_id(documents.select(doc_id(), sanitize_text()))
    with Workspace(documents.sparkSession) as workspace:
        profiles = workspace.materialize(_build_profiles(texts, config, workspace))
        representatives = workspace.materialize(
            profiles.groupBy("digest").agg(F.min("doc_id").alias("node"))
        )
        with_node = profiles.join(representatives, "digest")
        members = _get_bucket_members(
            with_node.where(F.col("doc_id") == F.col("node")), config, workspace
        )

        pivot_edges = _find_verified_edges(
            _build_pivot_tiles(members, config, workspace), profiles, config
        )
        roots = find_connected_components(pivot_edges, workspace)
        unresolved_tiles = _build_unresolved_tiles(
            _merge_pivot_buckets(members, workspace), roots, config, workspace
        )
        new_edges = _find_verified_edges(unresolved_tiles, profiles, config)
        known_edges = roots.withColumnRenamed("root", "neighbour")
        roots = find_connected_components(new_edges.unionByName(known_edges), workspace)

        cluster_id = F.coalesce("root", "node").alias("class_id")
        clusters = workspace.materialize(
            with_node.join(roots, "node", "left").select("doc_id", cluster_id)
        )
        cluster_sizes = workspace.materialize(clusters.groupBy("class_id").count())
        clustered = texts.join(
            clusters.join(cluster_sizes, "class_id"), "doc_id", "left"
        ).select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("count", F.lit(1)).alias("class_size"),
        )
        return persist_result(
            clustered.withColumn("kept", F.col("doc_id") == F.col("class_id"))
        )


def _build_profiles(
    texts: DataFrame, config: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Compute shingle vectors and LSH buckets for the documents that could have a near duplicate.

    ``length`` is a document's shingle count, and ``shared`` is how many of those also occur in
    another document. The rest have the maximum IDF, so ``shared / length`` is an upper bound on
    similarity. Only shared shingles are stored, since no others can be in an intersection.
    """
    corpus = BlockedCorpus(texts)
    n_documents = corpus.n_documents
    sampler = WeightedSampler(config.bands, config.band_size, config.seed)

    def hash_shingles(batch: pa.Array) -> np.ndarray:
        return extract_shingles(batch, config.shingle_words).hashes

    def profile_batch(batch: pa.RecordBatch, doc_counts: BlockCounts) -> Columns:
        hashes, counts, offsets = extract_shingles(batch["text"], config.shingle_words)
        doc_freq = doc_counts.of(hashes)
        idf = compute_smoothed_idf(doc_freq, n_documents)
        weight = np.add.reduceat(counts * idf, offsets[:-1])
        length = np.add.reduceat(counts, offsets[:-1])
        n_shared = np.add.reduceat(counts * (doc_freq > 1), offsets[:-1])
        is_candidate = n_shared >= config.least * length

        spans = [
            slice(*span)
            for span in zip(offsets[:-1][is_candidate], offsets[1:][is_candidate])
        ]
        is_stored = (doc_freq > 1) & np.repeat(is_candidate, np.diff(offsets))
        sizes = np.diff(lengths_to_offsets(is_stored)[offsets])[is_candidate]
        payloads = (hashes[span].tobytes() + counts[span].tobytes() for span in spans)
        weighted_vectors = (
            (
                hashes[span],
                compute_capped_tf_idf(counts[span], idf[span], config.threshold),
            )
            for span in spans
        )
        return {
            "doc_id": batch["doc_id"].filter(is_candidate),
            "digest": [hashlib.sha256(payload).digest() for payload in payloads],
            "weight": weight[is_candidate],
            "length": length[is_candidate],
            "shared": n_shared[is_candidate],
            "size": sizes,
            "shingles": pack_lists(
                hashes[is_stored].view(np.int64), lengths_to_offsets(sizes)
            ),
            "counts": pack_lists(
                counts[is_stored].astype(np.int32), lengths_to_offsets(sizes)
            ),
            "idf": pack_lists(idf[is_stored], lengths_to_offsets(sizes)),
            "buckets": [sampler.buckets(*vector) for vector in weighted_vectors],
        }

    return corpus.map_with_counts(
        hash_shingles, profile_batch, _PROFILE_SCHEMA, workspace
    )


def _get_bucket_members(
    profiles: DataFrame, config: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return ``bucket, pivot, doc_id, size`` for the non-pivot members of each bucket.

    The pivot is the member with the fewest unshared shingles. Any other member adds at least that
    many to the union, which gives an upper bound on similarity. Members whose bound is below the
    threshold are pruned.
    """
    n_unshared = (F.col("length") - F.col("shared")).alias("own")
    members = profiles.select(
        F.explode("buckets").alias("bucket"),
        "doc_id",
        "size",
        "length",
        "shared",
        n_unshared,
    )
    members = workspace.materialize(members)
    pivots = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min(F.struct("own", "doc_id")).alias("best")
    )
    upper_bound = F.col("shared") / (F.col("length") + F.col("best.own"))
    return workspace.materialize(
        members.join(workspace.materialize(pivots.where(F.col("count") > 1)), "bucket")
        .where(
            (F.col("doc_id") != F.col("best.doc_id")) & (upper_bound >= config.least)
        )
        .select("bucket", F.col("best.doc_id").alias("pivot"), "doc_id", "size")
    )


def _merge_pivot_buckets(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket, doc_id, size``, merging a pivot's buckets where that reduces the pair count.

    A group of near duplicates shares a bucket in every band and would otherwise be compared once
    per band.
    """
    bucket_sizes = members.groupBy("pivot", "bucket").count()
    unmerged_pairs = bucket_sizes.groupBy("pivot").agg(
        F.sum(F.pow("count", 2)).alias("pairs")
    )
    merged_sizes = members.groupBy("pivot").agg(
        F.count_distinct("doc_id").alias("count")
    )
    merged_id = F.when(F.pow("count", 2) <= F.col("pairs"), F.xxhash64("pivot")).alias(
        "pool"
    )
    merged_buckets = workspace.materialize(
        unmerged_pairs.join(merged_sizes, "pivot").select("pivot", merged_id)
    )
    bucket = F.coalesce("pool", "bucket").alias("bucket")
    return (
        members.join(merged_buckets, "pivot")
        .select(bucket, "doc_id", "size")
        .distinct()
    )


def _slice_count(size: Column, config: NearDedupConfig) -> Column:
    return F.ceil(size / config.tile_shingles)


def _hash_slice_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _build_pivot_tiles(
    members: DataFrame, config: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Build tiles that each compare a pivot with one slice of the documents in its buckets."""
    candidates = workspace.materialize(members.drop("bucket").distinct())
    n_slices = _slice_count(F.sum("size"), config).alias("slices")
    pivots = workspace.materialize(candidates.groupBy("pivot").agg(n_slices))
    sliced_candidates = candidates.join(pivots, "pivot").select(
        "pivot", _hash_slice_id("slices").alias("slice"), "doc_id"
    )
    slice_id = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    replicated_pivots = pivots.select("pivot", slice_id, F.col("pivot").alias("doc_id"))
    return sliced_candidates.unionByName(replicated_pivots).select(
        F.xxhash64("pivot", "slice").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("class_id"),
        (F.col("doc_id") == F.col("pivot")).alias("probes"),
    )


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, config: NearDedupConfig, workspace: Workspace
) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest cluster with the whole bucket.

    Every cross-cluster pair includes at least one such member, so no edge is missed.
    """
    with_root = members.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    clustered = workspace.materialize(
        with_root.select(
            "bucket", "doc_id", "size", F.coalesce("root", "doc_id").alias("class_id")
        )
    )
    cluster_sizes = clustered.groupBy("bucket", "class_id").agg(
        F.sum("size").alias("size")
    )
    grids = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "class_id"))["class_id"].alias("largest"),
        _slice_count(F.sum("size") - F.max("size"), config).alias("rows"),
        _slice_count(F.sum("size"), config).alias("columns"),
    )
    with_grid = clustered.join(
        workspace.materialize(grids.where(F.col("rows") > 0)), "bucket"
    )

    def build_tile_ids(
        count_col: str, tile_id_fn: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1), tile_id_fn
        )

    column_tiles = build_tile_ids(
        "rows", lambda row: F.xxhash64("bucket", row, _hash_slice_id("columns"))
    )
    row_tiles = build_tile_ids(
        "columns", lambda column: F.xxhash64("bucket", _hash_slice_id("rows"), column)
    )
    is_probe = F.col("class_id") != F.col("largest")
    tile_id = F.explode(
        F.when(is_probe, F.array_union(column_tiles, row_tiles)).otherwise(column_tiles)
    )
    return with_grid.select(
        tile_id.alias("tile"), "doc_id", "class_id", is_probe.alias("probes")
    )


def _find_verified_edges(
    tiles: DataFrame, profiles: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return verified ``node, neighbour`` edges between the clusters in each tile."""
    vectors = profiles.select("doc_id", "weight", "length", "shingles", "counts", "idf")
    with_vectors = tiles.join(vectors, "doc_id")
    verify = partial(_verify_tiles, least=config.least)
    return map_groups(
        with_vectors, "tile", verify, "node long, neighbour long", _BATCH_VECTORS
    )


def _verify_tiles(tiles: pa.RecordBatch, least: float) -> Columns:
    tile_offsets = run_offsets(run_start_mask(tiles["tile"].to_numpy()))
    edges = [
        edge
        for start, end in zip(tile_offsets, tile_offsets[1:])
        for edge in _find_spanning_edges(tiles.slice(start, end - start), least)
    ]
    return dict(zip(["node", "neighbour"], np.array(edges, np.int64).reshape(-1, 2).T))


def _find_spanning_edges(tile: pa.RecordBatch, least: float) -> list[tuple[int, int]]:
    """Return edges that merge clusters, comparing each probe with the tile by exact weighted Jaccard.

    When the differing shingles have a higher mean weight than the common ones, capping it at the
    common mean is equivalent to computing the similarity on raw counts.
    """
    cluster_ids, is_probe, weights, lengths = to_numpy_columns(
        tile, "class_id", "probes", "weight", "length"
    )
    hashes, offsets = unpack_lists(tile["shingles"])
    encoded = hashes.dictionary_encode()
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)
    counts, idf = (tile[name].flatten().to_numpy() for name in ("counts", "idf"))
    cluster_ids, edges = cluster_ids.copy(), []

    def meets_threshold(
        overlap: np.ndarray, totals: np.ndarray, probe: int
    ) -> np.ndarray:
        intersection = np.add.reduceat(overlap, offsets[:-1])
        return intersection >= least * (totals + totals[probe] - intersection)

    for probe in np.flatnonzero(is_probe):
        probe_cluster, span = cluster_ids[probe], slice(
            offsets[probe], offsets[probe + 1]
        )
        if (cluster_ids == probe_cluster).all():
            break
        probe_vector = np.zeros(len(encoded.dictionary), counts.dtype)
        probe_vector[shingle_ids[span]] = counts[span]
        overlap = np.minimum(probe_vector[shingle_ids], counts)
        is_similar = meets_threshold(overlap * idf, weights, probe) | meets_threshold(
            overlap, lengths, probe
        )
        matched_clusters = np.unique(
            cluster_ids[is_similar & (cluster_ids != probe_cluster)]
        )
        edges += [(probe_cluster, other) for other in matched_clusters]
        cluster_ids[np.isin(cluster_ids, matched_clusters)] = probe_cluster
    return edges
