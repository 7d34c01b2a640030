"""Deduplicate repeated word sequences with a prefix-partitioned suffix tree.

The full tree is never materialized. Suffixes are partitioned by a prefix that is extended while its
group is too large for one task, and each group is built top-down as one subtree (Tata, Hankins and
Patel, "Practical Suffix Tree Construction", 2004). An internal node of sufficient depth whose leaves
are preceded by different words is a maximal repeat. Only suffixes of candidate segments are added
to the tree, and identical segments are deduplicated first.

Words are delimited by ASCII whitespace and compared without normalization; a null text has no
words. For duplicate and null ids, see :func:`troylake.llm.documents.deduplicate_by_id`. Empty input
produces an empty result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    to_numpy_columns,
    lengths_to_row_indices,
    run_start_mask,
    run_offsets,
)
from troylake.llm.documents import to_binary_texts
from troylake.llm.execution import Columns, Workspace, map_groups
from troylake.llm.segments import (
    SEGMENT_KEY,
    Segmenter,
    remove_spans,
    find_candidate_segments,
    merge_split_repeats,
)
from troylake.llm.text import WordUnits, split_words
from troylake.operators.joins import union_all

WINDOW = 20
SUBTREE_LEAVES = 8192
_BATCH_LEAVES = 4096
_NO_PREDECESSOR = 0
# One row per (leaf, ancestor node) pair, for nodes at least `window` words deep.
_NODE_SCHEMA = "anchor long, segment long, offset int, length int, first struct<doc_id:long, start:long>"


def remove_later_repeats(
    documents: DataFrame, window: int = WINDOW, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by start position, so the first occurrence of a
    passage is kept. Returns one row per document with ``doc_id``, ``n_words``, the removed
    ``spans`` as word positions, and ``text``, the remaining words joined by single spaces.

    ``subtree_leaves`` limits the number of suffixes per subtree. It does not affect the result.
    """
    texts_df = to_binary_texts(documents)
    with Workspace(texts_df.sparkSession) as workspace:
        repeats_df = _find_repeats(texts_df, window, subtree_leaves, workspace)
        duplicates_df = repeats_df.where(F.struct("doc_id", "start") > F.col("first"))
        return remove_spans(texts_df, duplicates_df, WordUnits()).select(
            "doc_id",
            F.col("size").alias("n_words"),
            "spans",
            F.col("kept").cast("string").alias("text"),
        )


def maximal_repeats(
    documents: DataFrame, window: int = WINDOW, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Return all occurrences of each maximal repeat of at least ``window`` words.

    The schema matches :func:`troylake.llm.segments.merge_split_repeats`, with positions and lengths
    measured in words.
    """
    texts_df = to_binary_texts(documents)
    with Workspace(texts_df.sparkSession) as workspace:
        repeats_df = _find_repeats(texts_df, window, subtree_leaves, workspace)
        repeat_key = F.struct("first", "length").alias("repeat")
        return merge_split_repeats(
            repeats_df.select(repeat_key, "length", "doc_id", "start"), workspace
        )


def _find_repeats(
    texts_df: DataFrame, window: int, subtree_leaves: int, workspace: Workspace
) -> DataFrame:
    segments_df = find_candidate_segments(
        texts_df, Segmenter(WordUnits(), window, (3 * window + 4) // 5), workspace
    )
    with Workspace(texts_df.sparkSession) as tree_workspace:
        nodes_df = workspace.materialize(
            _find_repeat_nodes(segments_df, window, subtree_leaves, tree_workspace)
        )
    occurrences_df = segments_df.drop("length").join(nodes_df, SEGMENT_KEY)
    start = (F.col("start") + F.col("offset")).alias("start")
    return occurrences_df.select("doc_id", start, "length", "first")


def _find_repeat_nodes(
    segments_df: DataFrame, window: int, subtree_leaves: int, workspace: Workspace
) -> DataFrame:
    distinct_df = _deduplicate_segments(segments_df, workspace)
    # A segment with a unique anchor is a path that branches only at its end, into its duplicates.
    unbranched_df = distinct_df.where(~F.col("branches"))
    unbranched_df = unbranched_df.select(
        *SEGMENT_KEY, F.lit(0).alias("offset"), "length", "first"
    )
    suffixes = _explode_suffixes(distinct_df.where("branches"), window)
    return union_all(
        [unbranched_df, *_find_deep_nodes(suffixes, window, subtree_leaves, workspace)]
    )


def _deduplicate_segments(segments_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per distinct segment.

    Adds the occurrence count (``copies``), the earliest occurrence (``first``) and whether the
    segment's path in the tree can branch (``branches``).
    """
    has_branches = (F.min("segment") != F.max("segment")) | F.bool_or("periodic")
    anchors_df = workspace.materialize(
        segments_df.groupBy("anchor").agg(has_branches.alias("branches"))
    )
    distinct_df = segments_df.groupBy(*SEGMENT_KEY, "length", "text").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start")).alias("first")
    )
    return workspace.materialize(distinct_df.join(anchors_df, "anchor"))


def _explode_suffixes(segments_df: DataFrame, window: int) -> DataFrame:
    """Explode segments into one row per suffix of at least ``window`` words.

    ``before`` holds the hash of the window that starts one word earlier.
    """
    offset = F.col("offset")
    text = F.col("text").cast("string")
    previous_suffix = _take_words(text, offset - 1 - F.col("length"))
    predecessor_hash = F.when(offset > 0, _prefix(previous_suffix, window)).otherwise(
        _NO_PREDECESSOR
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - window))
    return segments_df.withColumn("offset", offsets).select(
        *SEGMENT_KEY,
        "offset",
        "copies",
        F.col("first").withField("start", F.col("first.start") + offset).alias("first"),
        predecessor_hash.alias("before"),
        _take_words(text, offset - F.col("length")).alias("text"),
    )


def _take_words(text: Column, count: Column) -> Column:
    """Return the first ``count`` words, or the last ``-count`` words if ``count`` is negative."""
    return F.call_function("substring_index", text, F.lit(" "), count)


def _prefix(text: Column, num_words: int) -> Column:
    return F.xxhash64(_take_words(text, F.lit(num_words)))


def _find_deep_nodes(
    suffixes: DataFrame, window: int, subtree_leaves: int, workspace: Workspace
) -> Iterator[DataFrame]:
    """Partition the suffixes by prefixes of 1, 3, 9, ... words and find each subtree's repeat nodes.

    Only skewed groups are split again, so each pass processes fewer suffixes.
    """
    bounded_dfs, prefix_length = [], 1
    while True:
        prefixed_df = suffixes.withColumn(
            "prefix", _prefix(F.col("text"), prefix_length)
        )
        prefix_counts_df = prefixed_df.groupBy("prefix").count()
        skewed_prefixes_df = workspace.materialize(
            prefix_counts_df.where(F.col("count") > subtree_leaves)
        )
        if skewed_prefixes_df.isEmpty():
            leaves_df = union_all([*bounded_dfs, prefixed_df])
            break
        flagged_df = workspace.materialize(
            prefixed_df.join(skewed_prefixes_df, "prefix", "left")
        )
        bounded_dfs.append(flagged_df.where(F.col("count").isNull()).drop("count"))
        suffixes = flagged_df.where(F.col("count").isNotNull()).drop("count")
        if prefix_length == window:
            yield _find_window_nodes(suffixes, window, workspace)
            leaves_df = _restart_after_skewed_windows(
                union_all(bounded_dfs), skewed_prefixes_df
            )
            break
        prefix_length = min(3 * prefix_length, window)
    find_nodes = partial(_find_subtree_nodes, window=window)
    yield map_groups(leaves_df, "prefix", find_nodes, _NODE_SCHEMA, _BATCH_LEAVES)


def _find_window_nodes(
    suffixes: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Emit each prefix still skewed at ``window`` words as a node, using a Spark aggregation."""
    leaves_df = suffixes.withColumn("text", _take_words(F.col("text"), F.lit(window)))
    nodes_df = leaves_df.groupBy("text").agg(F.min("first").alias("first"))
    occurrences_df = leaves_df.select(
        *SEGMENT_KEY, "offset", F.lit(window).alias("length"), "text"
    )
    return occurrences_df.join(workspace.materialize(nodes_df), "text").drop("text")


def _restart_after_skewed_windows(
    suffixes: DataFrame, skewed_prefixes_df: DataFrame
) -> DataFrame:
    """Clear the predecessor of each suffix whose preceding window is skewed.

    Repeats are not extended past a skewed window, so new ones must start at the next position.
    """
    skewed_windows_df = skewed_prefixes_df.select(
        F.col("prefix").alias("before"), F.lit(_NO_PREDECESSOR).alias("cut")
    )
    flagged_df = suffixes.join(skewed_windows_df, "before", "left")
    return flagged_df.withColumn("before", F.coalesce("cut", "before")).drop("cut")


class _TreeLevel(NamedTuple):
    """The suffix tree paths at one depth.

    ``leaves`` holds suffix indices grouped by path, ``bounds`` holds the group offsets, and
    ``internal`` flags the paths that end in an internal node.
    """

    depth: int
    leaves: np.ndarray
    bounds: np.ndarray
    internal: np.ndarray


def _find_subtree_nodes(suffixes: pa.RecordBatch, window: int) -> Columns:
    """Find the maximal repeats in a batch of complete subtrees, with one row per descendant leaf."""
    first_occurrences = suffixes["first"]
    corpus_order = np.lexsort(
        [first_occurrences.field(name).to_numpy() for name in ("start", "doc_id")]
    )
    suffixes = suffixes.take(corpus_order)
    copy_counts, predecessors = to_numpy_columns(suffixes, "copies", "before")

    level_results = [np.empty((3, 0), np.int64)]
    for depth, leaves, bounds, is_internal in _iter_tree_levels(
        suffixes["text"], copy_counts
    ):
        if depth < window:
            continue
        node_starts = bounds[:-1]
        node_ids = lengths_to_row_indices(np.diff(bounds))
        left_context = predecessors[leaves]
        left_differs = (left_context != left_context[node_starts][node_ids]) | (
            left_context == _NO_PREDECESSOR
        )
        is_maximal = is_internal & np.logical_or.reduceat(left_differs, node_starts)
        earliest_leaves = np.minimum.reduceat(leaves, node_starts)
        columns = [leaves, np.full(len(leaves), depth), earliest_leaves[node_ids]]
        level_results.append(np.stack(columns)[:, is_maximal[node_ids]])

    leaves, depths, earliest_leaves = np.hstack(level_results)
    return {
        **{name: suffixes[name].take(leaves) for name in (*SEGMENT_KEY, "offset")},
        "length": depths,
        "first": suffixes["first"].take(earliest_leaves),
    }


def _iter_tree_levels(texts: pa.Array, copy_counts: np.ndarray) -> Iterator[_TreeLevel]:
    """Build the suffix tree top-down, extending all paths by one word per level.

    A path ends in an internal node where its suffixes diverge or terminate. A path with a single
    occurrence is a leaf edge and is not extended further.
    """
    words, offsets = split_words(texts)
    symbols = words.dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(symbols, offsets[1:], 0)
    starts = offsets[:-1] + np.arange(len(texts))

    depth = 0
    leaves = np.arange(len(texts))
    path_ids = np.zeros(len(texts), np.int64)
    while len(leaves):
        next_symbols = symbols[starts[leaves] + depth]
        edge_keys = (path_ids << 32) + next_symbols
        order = np.argsort(edge_keys, kind="stable")
        leaves = leaves[order]
        next_symbols = next_symbols[order]
        edge_keys = edge_keys[order]
        bounds = run_offsets(run_start_mask(path_ids))
        min_symbols = next_symbols[bounds[:-1]]
        max_symbols = next_symbols[bounds[1:] - 1]
        yield _TreeLevel(
            depth, leaves, bounds, (min_symbols == 0) | (min_symbols != max_symbols)
        )

        path_ids = np.cumsum(run_start_mask(edge_keys))
        is_active = (next_symbols > 0) & (
            np.bincount(path_ids, copy_counts[leaves])[path_ids] > 1
        )
        depth = depth + 1
        leaves = leaves[is_active]
        path_ids = path_ids[is_active]
