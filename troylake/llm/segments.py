"""Minimizer-based prefilter for segments that may contain a repeated window.

A window is a fixed number of consecutive bytes or words. Its anchor is its minimizer: the smallest
hash among its shorter substrings (Roberts et al., "Reducing Storage Requirements for Biological
Sequence Comparison", 2004). A segment is a run of windows with the same anchor. Equal windows have
equal anchors, so a segment with a unique anchor contains no repeat and can skip suffix sorting.
There are no false negatives. Hash collisions only cause false positives, which the operators
discard by comparing the actual text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    hash_ngrams,
    to_numpy_columns,
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
    sliding_minimum,
    unpack_lists,
)
from troylake.llm.counting import BlockedCorpus, BlockCounts
from troylake.llm.execution import (
    Columns,
    Workspace,
    persist_result,
    map_texts,
    repartition_to_cores,
)
from troylake.llm.text import TextUnits

# Composite key that identifies a segment's text.
SEGMENT_KEY = ["anchor", "segment"]
_SEGMENT_SCHEMA = (
    "doc_id long, start long, length int, anchor long, periodic boolean, text binary"
)


class _Cuts(NamedTuple):
    """Segment metadata for a batch. Only ``periodic`` segments can repeat a window internally."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray

    def where(self, mask: np.ndarray) -> "_Cuts":
        return self._make(column[mask] for column in self)


@dataclass(frozen=True)
class Segmenter:
    """Splits texts into overlapping segments so that each window belongs to exactly one."""

    units: TextUnits
    window: int
    anchor_length: int

    def anchors(self, texts: pa.Array) -> np.ndarray:
        return self._cuts(*self.units.split(texts)).anchor

    def segments(
        self, batch: pa.RecordBatch, anchor_counts: BlockCounts | None = None
    ) -> Columns:
        """Split ``doc_id, start, text`` rows into segments.

        If ``anchor_counts`` is given, drop non-periodic segments whose anchor occurs only once.
        """
        units, offsets = self.units.split(batch["text"])
        cuts = self._cuts(units, offsets)
        if anchor_counts is not None:
            cuts = cuts.where(cuts.periodic | (anchor_counts.of(cuts.anchor) > 1))
        doc_ids, base_offsets = to_numpy_columns(batch, "doc_id", "start")
        segment_units = units.take(concat_ranges(cuts.start, cuts.length))
        return {
            "doc_id": doc_ids[cuts.row],
            "start": base_offsets[cuts.row] + cuts.start - offsets[cuts.row],
            "length": cuts.length,
            "anchor": cuts.anchor.view(np.int64),
            "periodic": cuts.periodic,
            "text": self.units.join(segment_units, lengths_to_offsets(cuts.length)),
        }

    def _cuts(self, units: pa.Array, offsets: np.ndarray) -> _Cuts:
        max_anchor_offset = self.window - self.anchor_length
        hashes = hash_ngrams(self.units.symbols(units), self.anchor_length)
        anchors = sliding_minimum(hashes, max_anchor_offset + 1)
        window_ends = offsets[1:] - self.window + 1
        has_window = window_ends > offsets[:-1]

        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[offsets[:-1][has_window]] = is_boundary[window_ends[has_window]] = (
            True
        )
        # Periodic text keeps the same anchor throughout, so split long runs to bound segment length.
        bounds = np.flatnonzero(is_boundary)
        n_splits = (np.diff(bounds) - 1) // self.window
        is_boundary[
            np.repeat(bounds[:-1], n_splits) + concat_ranges(1, n_splits) * self.window
        ] = True
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]

        is_periodic = np.zeros(len(starts), bool)
        anchor_repeats = np.flatnonzero(
            (hashes[max_anchor_offset:] == anchors) & ~is_boundary[:-1]
        )
        is_periodic[np.searchsorted(starts, anchor_repeats, "right") - 1] = True
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        cuts = _Cuts(
            row_indices,
            starts,
            np.diff(bounds) + self.window - 1,
            anchors[starts],
            is_periodic,
        )
        return cuts.where(starts < window_ends[row_indices])


def find_candidate_segments(
    texts: DataFrame, segmenter: Segmenter, workspace: Workspace
) -> DataFrame:
    """Find every occurrence of a segment that may contain a repeated window.

    Returns ``doc_id, start, length, anchor, periodic, text, segment``, materialized in
    ``workspace``.
    """
    corpus = BlockedCorpus(texts.withColumn("start", F.lit(0)))
    candidates = corpus.map_with_counts(
        segmenter.anchors, segmenter.segments, _SEGMENT_SCHEMA, workspace
    )
    return workspace.materialize(_with_segment_hash(candidates))


def resegment(segments: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Split existing segments again using a segmenter with a longer anchor."""
    texts = segments.select("doc_id", "start", "text")
    return _with_segment_hash(map_texts(texts, segmenter.segments, _SEGMENT_SCHEMA))


def _with_segment_hash(segments: DataFrame) -> DataFrame:
    return segments.withColumn("segment", F.xxhash64("text"))


def merge_split_repeats(occurrences: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge repeats that were split at segment boundaries.

    ``occurrences`` has ``repeat, length, doc_id, start``. Repeats that overlap and have the same
    relative offsets between their occurrences are merged into one passage. Returns every occurrence
    of every passage as ``first, length, n_occurrences, doc_id, start``, where the location of the
    ``first`` occurrence and the length identify the passage. If a passage contains a long, more
    frequent passage, only its parts around the ends of that inner passage are returned.
    """
    occurrences = workspace.materialize(occurrences)
    start = F.col("first.start")
    first_location = F.min(F.struct("doc_id", "start")).alias("first")
    first_occurrences = workspace.materialize(
        occurrences.groupBy("repeat").agg(first_location)
    )
    repeats = (
        occurrences.join(first_occurrences, "repeat")
        .groupBy("repeat", "first", "length")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.bit_xor(F.xxhash64("doc_id", F.col("start") - start)).alias("pattern"),
        )
    )
    window_spec = Window.partitionBy("first.doc_id", "pattern").orderBy(start, "length")
    prev_max_end = F.max(start + F.col("length")).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    passages = (
        repeats.withColumn("continues", F.coalesce(start <= prev_max_end, F.lit(False)))
        .withColumn("passage", F.count_if(~F.col("continues")).over(window_spec))
        .groupBy("first.doc_id", "pattern", "passage", "n_occurrences")
        .agg(
            F.min_by("repeat", start).alias("repeat"),
            F.min("first").alias("first"),
            (F.max(start + F.col("length")) - F.min(start)).alias("length"),
        )
        .drop("doc_id")
    )
    merged = occurrences.drop("length").join(workspace.materialize(passages), "repeat")
    return persist_result(
        merged.select("first", "length", "n_occurrences", "doc_id", "start")
    )


def remove_spans(texts: DataFrame, spans: DataFrame, units: TextUnits) -> DataFrame:
    """Remove ``spans`` (possibly overlapping ``doc_id, start, length`` rows) from the texts.

    Returns ``doc_id``, the original ``size``, the merged removed ``spans`` (``start`` and exclusive
    ``end``), and the remaining bytes as ``kept``.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = units.split(batch["text"])
        flat_spans, span_offsets = unpack_lists(batch["spans"])
        row_indices = lengths_to_row_indices(np.diff(span_offsets))
        # Leave a one-unit gap after each text so that spans from adjacent texts are not merged.
        shifts = offsets[:-1] + np.arange(batch.num_rows)
        starts = flat_spans.field("start").to_numpy() + shifts[row_indices]
        max_ends = np.maximum.accumulate(starts + flat_spans.field("length").to_numpy())
        is_start = starts > np.append(-1, max_ends)[:-1]
        row_indices = row_indices[is_start]
        starts = starts[is_start]
        ends = max_ends[np.roll(is_start, -1)]

        keep_mask = np.ones(len(values), bool)
        keep_mask[concat_ranges(starts - row_indices, ends - starts)] = False
        merged_offsets = np.searchsorted(row_indices, np.arange(batch.num_rows + 1))
        merged_spans = [starts - shifts[row_indices], ends - shifts[row_indices]]
        kept_offsets = offsets - lengths_to_offsets(ends - starts)[merged_offsets]
        return {
            "doc_id": batch["doc_id"],
            "size": np.diff(offsets),
            "spans": pack_lists(
                pa.StructArray.from_arrays(merged_spans, ["start", "end"]),
                merged_offsets,
            ),
            "kept": units.join(values.filter(keep_mask), kept_offsets),
        }

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "length")))
    spans_by_doc = persist_result(
        spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    )
    schema = "doc_id long, size long, spans array<struct<start: long, end: long>>, kept binary"
    return map_texts(
        repartition_to_cores(texts).join(spans_by_doc, "doc_id", "left"),
        remove_from_batch,
        schema,
    )
