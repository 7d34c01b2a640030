"""Tokenize batches of texts into bytes or words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from troylake.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = _NON_WHITESPACE_MASK
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with per-text offsets.

    A word is a run of bytes for which ``word_byte_mask`` is true.
    """
    data, offsets = unpack_bytes(texts)
    is_word_byte = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    words = pack_bytes(
        data[is_word_byte], lengths_to_offsets(inclusive_ends - starts + 1)
    )
    return words, np.searchsorted(starts, offsets)


class ByteUnits:
    """Tokenizer that treats each UTF-8 byte as one unit."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = unpack_bytes(texts)
        return pa.array(data), offsets

    def symbols(self, units: pa.Array) -> np.ndarray:
        return units.to_numpy()

    def join(self, units: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pack_bytes(units.to_numpy(), offsets)


class WordUnits:
    """Tokenizer that splits on ASCII whitespace and rejoins words with a single space."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return split_words(texts)

    def symbols(self, units: pa.Array) -> np.ndarray:
        return hash_strings(units)

    def join(self, units: pa.Array, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(pack_lists(units, offsets), b" ")


TextUnits = ByteUnits | WordUnits
