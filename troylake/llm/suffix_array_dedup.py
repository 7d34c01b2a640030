"""Find and remove long repeated byte strings with enhanced suffix arrays.

Spark filters the corpus to candidate segments, deduplicates them and groups them by anchor. Each
task sorts the suffixes of its segments and traverses the LCP intervals to find maximal repeats,
reporting all occurrences rather than only those adjacent in sort order. Skewed anchors, which have
too many distinct segments, are first split using longer anchors.

Texts are processed as UTF-8 bytes, null texts are treated as empty, and matches never cross document
boundaries. For duplicate and null ids, see :func:`troylake.llm.documents.deduplicate_by_id`. Empty
input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import to_numpy_columns, concat_ranges, run_start_mask
from troylake.llm.documents import to_binary_texts
from troylake.llm.execution import Columns, Workspace, map_groups
from troylake.llm.segments import (
    SEGMENT_KEY,
    Segmenter,
    resegment,
    remove_spans,
    find_candidate_segments,
    merge_split_repeats,
)
from troylake.llm.suffix_array import EnhancedSuffixArray, LcpInterval
from troylake.llm.text import ByteUnits
from troylake.operators.joins import union_all

MIN_LENGTH = 400
GROUP_SEGMENTS = 2048
_BATCH_SEGMENTS = 128
_OCCURRENCE_SCHEMA = "anchor long, segment long, offset int, length int"


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    group_segments: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Remove every sequence of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` and the
    remaining bytes in ``kept``. A span boundary can split a multi-byte character, so ``kept`` is
    not always valid UTF-8.

    ``group_segments`` limits the number of distinct segments per anchor that a task sorts together.
    It does not affect the result.
    """
    texts_df = to_binary_texts(documents)
    with Workspace(texts_df.sparkSession) as workspace:
        spans_df = _scan_segments(
            texts_df, min_length, group_segments, _find_covering_spans, workspace
        )
        return remove_spans(texts_df, spans_df, ByteUnits()).withColumnRenamed(
            "size", "n_bytes"
        )


def repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    group_segments: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Return all occurrences of each maximal repeat of at least ``min_length`` bytes.

    The schema matches :func:`troylake.llm.segments.merge_split_repeats`.
    """
    texts_df = to_binary_texts(documents)
    with Workspace(texts_df.sparkSession) as workspace:
        occurrences_df = _scan_segments(
            texts_df, min_length, group_segments, _find_occurrences, workspace
        )
        repeat_key = F.md5(
            F.substring("text", F.col("offset") + 1, F.col("length"))
        ).alias("repeat")
        return merge_split_repeats(
            occurrences_df.select(repeat_key, "length", "doc_id", "start"), workspace
        )


def _scan_segments(
    texts_df: DataFrame,
    min_length: int,
    group_segments: int,
    find_spans: Callable[[pa.RecordBatch, int], Columns],
    workspace: Workspace,
) -> DataFrame:
    """Apply ``find_spans`` to the distinct segments and join the spans back to every occurrence."""
    segments = _build_bounded_segments(texts_df, min_length, group_segments, workspace)
    copy_count = F.count("*").alias("copies")
    distinct_df = segments.groupBy(*SEGMENT_KEY, "length", "periodic", "text").agg(
        copy_count
    )
    scan_batch = partial(find_spans, min_length=min_length)
    spans_df = map_groups(
        distinct_df, "anchor", scan_batch, _OCCURRENCE_SCHEMA, _BATCH_SEGMENTS
    )
    occurrences_df = segments.drop("length").join(
        workspace.materialize(spans_df), SEGMENT_KEY
    )
    return occurrences_df.withColumn("start", F.col("start") + F.col("offset"))


def _build_bounded_segments(
    texts_df: DataFrame, min_length: int, group_segments: int, workspace: Workspace
) -> DataFrame:
    """Return the candidate segments, splitting skewed anchors with progressively longer ones.

    The loop ends at the latest when the anchor length reaches ``min_length``, since identical
    segments are counted only once.
    """
    segmenter = Segmenter(ByteUnits(), min_length, (min_length + 1) // 2)
    bounded_dfs = []
    segments = find_candidate_segments(texts_df, segmenter, workspace)
    while slack := min_length - segmenter.anchor_length:
        group_sizes_df = segments.groupBy("anchor").agg(
            F.count_distinct("segment").alias("size")
        )
        skewed_anchors_df = workspace.materialize(
            group_sizes_df.where(F.col("size") > group_segments)
        )
        if skewed_anchors_df.isEmpty():
            break
        bounded_dfs.append(segments.join(skewed_anchors_df, "anchor", "left_anti"))
        segmenter = replace(segmenter, anchor_length=min_length - slack // 4)
        resegmented_df = resegment(
            segments.join(skewed_anchors_df, "anchor", "left_semi"), segmenter
        )
        segments = workspace.materialize(resegmented_df)
    return union_all([*bounded_dfs, segments])


class _MaximalRepeats:
    """The maximal repeats in a batch of distinct segments, stored as suffix array intervals.

    A non-periodic segment with a unique anchor can only repeat in full, across its duplicates. It
    is added as a single-suffix interval and needs no sorting.
    """

    def __init__(self, segments: pa.RecordBatch, min_length: int):
        columns = to_numpy_columns(segments, "anchor", "length", "copies", "periodic")
        anchors, lengths, copy_counts, is_periodic = columns
        is_group_start = run_start_mask(anchors)
        is_singleton = is_group_start & np.roll(is_group_start, -1) & ~is_periodic
        rows_to_sort = np.flatnonzero(~is_singleton)
        full_match_rows = np.flatnonzero(is_singleton & (copy_counts > 1))
        suffix_array = EnhancedSuffixArray(
            segments["text"].take(rows_to_sort),
            copy_counts[rows_to_sort] > 1,
            min_length,
        )

        self.segment = np.append(rows_to_sort[suffix_array.segment], full_match_rows)
        self.offset = np.pad(suffix_array.offset, (0, len(full_match_rows)))
        self.twin = np.pad(suffix_array.twin, (0, len(full_match_rows)))
        full_matches = enumerate(
            lengths[full_match_rows].tolist(), len(suffix_array.segment)
        )
        self.intervals = suffix_array.maximal_repeats()
        self.intervals += [
            LcpInterval(length, row, row + 1) for row, length in full_matches
        ]
        self._keys = {name: segments[name].to_numpy() for name in SEGMENT_KEY}

    def places(self, suffix_indices: np.ndarray, lengths: np.ndarray) -> Columns:
        keys = {
            name: values[self.segment[suffix_indices]]
            for name, values in self._keys.items()
        }
        return {**keys, "offset": self.offset[suffix_indices], "length": lengths}


def _find_occurrences(segments: pa.RecordBatch, min_length: int) -> Columns:
    repeats = _MaximalRepeats(segments, min_length)
    lengths, starts, ends = np.array(repeats.intervals, np.int64).reshape(-1, 3).T
    suffix_indices = concat_ranges(starts, ends - starts)
    lengths = np.repeat(lengths, ends - starts)
    is_original = ~repeats.twin[suffix_indices]
    return repeats.places(suffix_indices[is_original], lengths[is_original])


def _find_covering_spans(segments: pa.RecordBatch, min_length: int) -> Columns:
    """Return the occurrences not nested in another, which cover the same bytes as the full set."""
    repeats = _MaximalRepeats(segments, min_length)
    max_lengths = np.zeros(len(repeats.segment), np.int64)
    for length, start, end in reversed(repeats.intervals):
        max_lengths[start:end] = length
    positions = (repeats.segment << 32) + repeats.offset
    suffix_indices = np.flatnonzero(max_lengths)
    suffix_indices = suffix_indices[np.argsort(positions[suffix_indices])]
    outermost = suffix_indices[
        run_start_mask(
            np.maximum.accumulate(
                positions[suffix_indices] + max_lengths[suffix_indices]
            )
        )
    ]
    return repeats.places(outermost, max_lengths[outermost])
