"""Utilities for Arrow-backed ragged NumPy arrays and 64-bit hashing.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i] : offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def unpack_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if len(strings) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, reading it in 8-byte blocks."""
    data, offsets = unpack_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += (lengths + 1).astype(np.uint64) * GOLDEN_GAMMA

    long_rows = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_rows] - 1) // 8
    row_indices = np.repeat(long_rows, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[row_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[row_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        row_indices,
        mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of ``symbols`` in about ``log2(n)`` passes."""
    hashes = symbols.astype(np.uint64, copy=False)
    steps = _doubling_steps(n)
    multipliers = mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | np.uint64(1)
    for step, multiplier in zip(steps, multipliers):
        combined = hashes[:-step] * multiplier
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
    return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(n: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``n``, at most doubling it each time."""
    return [min(2**power, n - 2**power) for power in range((n - 1).bit_length())]


class HashIndex:
    """Binary search over sorted hashes, with a low-bits prefilter to reject most misses early."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._seen = np.zeros(2 ** (len(hashes).bit_length() + 4), bool)
        self._seen[self._slots(hashes)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``queries`` and in the sorted hashes."""
        candidates = np.flatnonzero(self._seen[self._slots(queries)])
        positions = np.minimum(
            np.searchsorted(self._hashes, queries[candidates]), len(self._hashes) - 1
        )
        is_match = self._hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._seen) - 1)
