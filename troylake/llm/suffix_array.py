"""Enhanced suffix array and longest common prefix (LCP) interval tree for a batch of segments.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays" (2004).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from troylake.llm.arrays import (
    concat_ranges,
    lengths_to_row_indices,
    run_start_mask,
    unpack_bytes,
)


class LcpInterval(NamedTuple):
    """The range ``[first, end)`` of sorted suffixes that share a prefix of ``length`` bytes."""

    length: int
    first: int
    end: int


class EnhancedSuffixArray:
    """Sorted suffixes of at least ``min_length`` bytes, with their LCP array.

    For each suffix, ``segment`` and ``offset`` give its start position, ``before`` the preceding
    symbol, and ``lcp`` the common prefix length with the previous suffix in sort order. Segments
    are delimited by unique sentinels, so matches never cross a segment boundary.

    A segment flagged in ``has_duplicates`` represents several identical segments. Its full text is
    added as one extra suffix, flagged in ``twin``, since the duplicates contribute no other repeat.
    """

    def __init__(self, segments: pa.Array, has_duplicates: np.ndarray, min_length: int):
        data, offsets = unpack_bytes(segments)
        lengths = np.diff(offsets)
        symbols = np.insert(
            data.astype(np.int32), offsets, 256 + np.arange(len(offsets))
        )
        ranks = _compute_prefix_ranks(symbols, int(lengths.max(initial=0)))

        suffix_counts = lengths - min_length + 1 + has_duplicates
        segment = lengths_to_row_indices(suffix_counts)
        offset = concat_ranges(-has_duplicates.astype(np.int64), suffix_counts)
        is_duplicate = offset < 0
        offset = np.maximum(offset, 0)
        positions = offsets[segment] + segment + 1 + offset
        order = np.argsort(ranks[-1][positions], kind="stable")
        positions = positions[order]

        self.min_length = min_length
        self.segment = segment[order]
        self.offset = offset[order]
        self.twin = is_duplicate[order]
        self.before = np.where(self.twin, -1 - self.segment, symbols[positions - 1])
        self.lcp = _compute_lcp_array(
            ranks, positions, lengths[self.segment] - self.offset
        )

    def maximal_repeats(self) -> list[LcpInterval]:
        """Return the LCP intervals of all maximal repeats, children before parents.

        Uses a stack-based bottom-up traversal. Every LCP interval is right-maximal; it is also
        left-maximal if its occurrences are not all preceded by the same symbol.
        """
        left_run_ids = np.cumsum(run_start_mask(self.before))
        depths = np.append(np.where(self.lcp >= self.min_length, self.lcp, 0), 0)
        # Skip top-level intervals with a single preceding symbol: nothing in them is left-maximal.
        top_level_bounds = np.flatnonzero(depths == 0)
        is_left_diverse = (
            left_run_ids[top_level_bounds[1:] - 1] > left_run_ids[top_level_bounds[:-1]]
        )
        rows_to_scan = concat_ranges(
            top_level_bounds[:-1][is_left_diverse] + 1,
            np.diff(top_level_bounds)[is_left_diverse],
        )

        intervals, stack = [], [(0, 0)]
        for row, lcp in zip(rows_to_scan.tolist(), depths[rows_to_scan].tolist()):
            start = row - 1
            while lcp < stack[-1][0]:
                length, start = stack.pop()
                if left_run_ids[row - 1] > left_run_ids[start]:
                    intervals.append(LcpInterval(length, start, row))
            if lcp > stack[-1][0]:
                stack.append((lcp, start))
        return intervals


def _compute_prefix_ranks(symbols: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Compute ranks by prefix doubling: entry ``k`` ranks the ``2 ** k`` symbols at each position."""
    ranks = [symbols]
    for level in range(max_length.bit_length()):
        rank, step = ranks[-1], 2**level
        pair_keys = rank.astype(np.int64) * (int(rank.max()) + 2)
        pair_keys[:-step] += rank[step:] + 1
        ranks.append(np.unique(pair_keys, return_inverse=True)[1].astype(np.int32))
    return ranks


def _compute_lcp_array(
    ranks: list[np.ndarray], positions: np.ndarray, suffix_lengths: np.ndarray
) -> np.ndarray:
    """Compute each suffix's LCP with the previous suffix by descending the rank levels."""
    lcp = np.zeros(len(positions), np.int64)
    previous_positions = np.roll(positions, 1)
    max_lcp = np.minimum(suffix_lengths, np.roll(suffix_lengths, 1))
    max_lcp[:1] = 0
    for level, rank in reversed(list(enumerate(ranks))):
        is_match = rank[positions + lcp] == rank[previous_positions + lcp]
        lcp += (is_match & (lcp + 2**level <= max_lcp)) * 2**level
    return lcp
