"""TF-IDF shingle vectors and weighted MinHash signatures (improved consistent weighted sampling).

The probability that a sample of two vectors collides equals their weighted Jaccard similarity
(Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from troylake.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ngrams,
    hash_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from troylake.llm.text import split_words

_SHINGLE_BATCH_SIZE = 256


class Shingles(NamedTuple):
    """The sorted, distinct shingle ``hashes`` of each text, with their per-text ``counts``."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


def extract_shingles(texts: pa.Array, size: int) -> Shingles:
    """Extract shingles of ``size`` lowercased words. A shorter or empty text yields one shingle."""
    words, word_offsets = split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(np.diff(word_offsets), size)
    padded_offsets = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], np.diff(word_offsets))] = (
        hash_strings(words)
    )

    hashes = hash_ngrams(word_hashes, size)[
        concat_ranges(padded_offsets[:-1], padded_lengths - size + 1)
    ]
    shingle_offsets = lengths_to_offsets(padded_lengths - size + 1)
    for start, end in zip(shingle_offsets, shingle_offsets[1:]):
        hashes[start:end].sort()
    is_run_start = run_start_mask(hashes)
    is_run_start[shingle_offsets[:-1]] = True
    run_bounds = run_offsets(is_run_start)
    return Shingles(
        hashes[is_run_start],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, shingle_offsets),
    )


def compute_smoothed_idf(
    document_frequency: np.ndarray, n_documents: int
) -> np.ndarray:
    """Return the smoothed IDF, which is 1 for a shingle that appears in every document."""
    return 1 + np.log((1 + n_documents) / (1 + document_frequency))


def compute_capped_tf_idf(
    counts: np.ndarray, idf: np.ndarray, cap_quantile: float
) -> np.ndarray:
    """Return one text's TF-IDF weights, capping IDF near the ``cap_quantile`` of its shingles.

    Rarer shingles may be edits to a heavily duplicated text and would otherwise dominate the
    samples. The cap is the mean IDF over the 10% of shingles just below the quantile, which keeps
    it stable under small edits.
    """
    sorted_idf = np.sort(np.repeat(idf, counts))
    cutoff = max(int(cap_quantile * len(sorted_idf)), 1)
    idf_cap = sorted_idf[:cutoff][-max(len(sorted_idf) // 10, 1) :].mean()
    return counts * np.minimum(idf, idf_cap)


class WeightedSampler:
    """Draws ``bands * band_size`` consistent samples and hashes each band to an LSH bucket.

    Random variates come from seeded lookup tables, indexed by two 16-bit hashes of the shingle and
    the sample index. This is several times faster than computing three logarithms per draw.
    """

    def __init__(self, bands: int, band_size: int, seed: int):
        rng = np.random.default_rng(seed)
        self._bands = bands
        self._salts = rng.integers(
            0, 2**64, (bands * band_size, 1), np.uint64
        ) | np.uint64(1)
        self._multipliers = self._salts.astype(np.uint32)
        self._r = rng.gamma(2.0, size=2**16).astype(np.float32)
        self._beta = rng.random(2**16, np.float32)
        self._log_c = np.log(rng.gamma(2.0, size=2**16)).astype(np.float32)

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a vector's samples, each a hash of the chosen shingle and its quantized weight."""
        sample_idx = np.arange(len(self._salts))
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        samples = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            log_a, t = self._draw(hashes[batch], weights[batch])
            min_idx = log_a.argmin(axis=1)
            selected_t = t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            is_new_min = log_a[sample_idx, min_idx] < min_log_a
            samples = np.where(
                is_new_min, hashes[batch][min_idx] + selected_t * GOLDEN_GAMMA, samples
            )
            min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
        return samples

    def buckets(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        salted = mix64(self.samples(hashes, weights) + self._salts[:, 0])
        return salted.reshape(self._bands, -1).sum(axis=1).view(np.int64)

    def _draw(
        self, hashes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return Ioffe's ``ln a`` and ``t``, with one row per sample and one column per shingle."""
        low_bits = hashes.astype(np.uint32)
        high_bits = (hashes >> 32).astype(np.uint32)
        table_idx = ((self._multipliers * low_bits) >> 16).astype(np.intp)
        r = self._r.take(table_idx)
        beta = self._beta.take(table_idx)
        log_c = self._log_c.take((self._multipliers * high_bits) >> 16)
        t = np.floor(np.log(weights).astype(np.float32) / r + beta)
        return log_c - r * (t - beta + 1), t
