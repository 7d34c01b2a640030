"""Language identification with hyperdimensional computing.

Each letter is assigned a random +1/-1 vector. An n-gram's vector is the element-wise product of its
letter vectors, each rotated by its position, and a text's profile is the sum of its n-gram vectors.
A language's prototype is the sum of its training profiles, and each text is assigned the language
whose prototype has the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry
using Random Indexing", 2016).

Text is lowercased, and each run of non-letters is collapsed to a single space. Integer sums are
order-independent, so the fitted model does not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    GOLDEN_GAMMA,
    hash_ngrams,
    mix64,
    to_numpy_columns,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from troylake.llm.documents import doc_id, sanitize_text
from troylake.llm.execution import (
    Columns,
    map_partitions,
    slice_batch,
    repartition_to_cores,
)

UNDETERMINED = "und"
# Prototypes are broadcast to every task, so the number of languages is limited.
MAX_LANGUAGES = 1024
_MAX_BATCH_BYTES = 2**19
_MAX_BATCH_TEXTS = 512
_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class HypervectorEncoder:
    """Encodes letters and n-grams as hypervectors. ``dimensions`` must be a multiple of 64."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the n-gram vectors of each group of texts. Group ids are zero-based."""
        alphabet, letters, offsets = _encode_letters(texts, padding=max(self.n - 2, 1))
        counts = np.maximum(np.diff(offsets) - self.n + 1, 0)
        starts = concat_ranges(offsets[:-1], counts)
        encoded = pa.array(hash_ngrams(letters, self.n)[starts]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()
        ngram_groups = group_ids[lengths_to_row_indices(counts)]
        unique_starts = np.empty(len(encoded.dictionary), np.int64)
        unique_starts[ngram_ids] = starts

        rotated = self._rotated_letters(alphabet)
        sums = np.zeros((group_ids.max() + 1, self.dimensions))
        # float32 represents integers exactly up to 2 ** 24.
        dtype = np.float32 if len(starts) < 2**24 else np.float64
        chunk_ids, chunk_offsets = np.divmod(ngram_ids, _NGRAM_BATCH_SIZE)
        for i, lo in enumerate(range(0, len(unique_starts), _NGRAM_BATCH_SIZE)):
            positions, in_chunk = unique_starts[
                lo : lo + _NGRAM_BATCH_SIZE
            ], np.flatnonzero(chunk_ids == i)
            signs = np.bitwise_xor.reduce(
                [bits[letters[positions + k]] for k, bits in enumerate(rotated)]
            )
            vectors = (1 - 2 * np.unpackbits(signs, axis=1).view(np.int8)).astype(dtype)
            flat_indices = (
                ngram_groups[in_chunk] * len(positions) + chunk_offsets[in_chunk]
            )
            freqs = np.bincount(
                flat_indices, minlength=len(sums) * len(positions)
            ).reshape(-1, len(positions))
            sums += freqs.astype(dtype) @ vectors
        return sums

    def _rotated_letters(self, alphabet: np.ndarray) -> list[np.ndarray]:
        """Return the packed sign bits of each letter vector, rotated for each n-gram position.

        XORing sign bits is equivalent to multiplying the vectors element-wise.
        """
        seeds = mix64(alphabet.astype(np.uint64) + np.uint64(self.seed << 21))
        steps = np.arange(1, self.dimensions // 64 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        bits = np.unpackbits(
            mix64(seeds[:, None] + steps).astype("<u8").view(np.uint8), axis=1
        )
        return [
            np.packbits(np.roll(bits, k, axis=1), axis=1)
            for k in reversed(range(self.n))
        ]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-norm ``prototypes`` row per entry in sorted ``languages``."""

    space: HypervectorEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, encoder: HypervectorEncoder = HypervectorEncoder()
    ) -> "LanguageModel":
        """Train on all rows with a non-null ``lang`` and at least one letter in ``text``."""

        def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            totals: dict[str, np.ndarray] = {}
            for batch in _split_batches(batches):
                labels = batch["lang"].dictionary_encode()
                sums = encoder.bundle(batch["text"], labels.indices.to_numpy()).astype(
                    np.int64
                )
                for lang, profile in zip(labels.dictionary.to_pylist(), sums):
                    totals[lang] = totals.get(lang, 0) + profile
                _check_language_count(len(totals))
            yield {"lang": list(totals), "profile": list(totals.values())}

        labelled = documents.where(F.col("lang").isNotNull())
        labelled = repartition_to_cores(
            labelled.select(F.col("lang").cast("string"), sanitize_text())
        )
        sums = (
            map_partitions(labelled, sum_profiles, "lang string, profile array<long>")
            .select("lang", F.posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .limit((MAX_LANGUAGES + 1) * encoder.dimensions)
            .toArrow()
        )
        _check_language_count(len(sums) // encoder.dimensions)
        sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])
        labels, values = to_numpy_columns(sums, "lang", "value")
        totals = values.reshape(-1, encoder.dimensions).astype(np.float64)
        is_nonzero = totals.any(axis=1)
        prototypes = totals[is_nonzero] / np.linalg.norm(
            totals[is_nonzero], axis=1, keepdims=True
        )
        return cls(
            encoder, tuple(labels[:: encoder.dimensions][is_nonzero]), prototypes
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, lang_pred, score`` for each row, based only on its full text.

        The score is the cosine similarity to the nearest prototype, clipped at 0. Ties resolve to
        the first language. Null texts and texts without letters are labelled ``und`` with score 0,
        as are all texts if the model has no languages. Duplicate rows and null ids are preserved.
        """
        encoder = self.space
        labels = np.array([*self.languages, UNDETERMINED])
        prototypes = documents.sparkSession.sparkContext.broadcast(self.prototypes)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            profiles = encoder.bundle(batch["text"], np.arange(batch.num_rows))
            norms = np.linalg.norm(profiles, axis=1)
            cosines = (
                profiles @ prototypes.value.T / np.maximum(norms, 1)[:, None]
            ).round(12)
            undetermined_scores = np.where(norms > 0, -np.inf, np.inf)
            label_indices = np.column_stack([cosines, undetermined_scores]).argmax(
                axis=1
            )
            scores = cosines.max(axis=1, initial=0)
            return {
                "doc_id": batch["doc_id"],
                "lang_pred": labels[label_indices],
                "score": scores,
            }

        texts = repartition_to_cores(documents.select(doc_id(), sanitize_text()))
        schema = "doc_id long, lang_pred string, score double"
        return map_partitions(
            texts, lambda batches: map(predict_batch, _split_batches(batches)), schema
        )


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_BATCH_TEXTS):
            yield from slice_batch(
                batch.slice(start, _MAX_BATCH_TEXTS), _MAX_BATCH_BYTES
            )


def _encode_letters(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode texts, returning the alphabet's code points, letter indices and offsets.

    Index 0 is the space character. Texts with letters get ``padding`` leading spaces and one
    trailing space; texts without letters are encoded as empty.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        " ".join([*lowercased, ""]).encode("utf-32-le"), np.uint32
    )
    unique_codes = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(code for code in unique_codes if chr(code).isalpha())]
    )
    code_to_index = np.zeros(unique_codes[-1] + 1, np.int32)
    code_to_index[alphabet] = np.arange(len(alphabet))

    letters = code_to_index.take(code_points)
    keep_indices = np.flatnonzero((letters > 0) | np.roll(letters > 0, 1))
    offsets = np.searchsorted(
        keep_indices, lengths_to_offsets([len(text) + 1 for text in lowercased])
    )
    pad_lengths = padding * (np.diff(offsets) > 0)
    padded = np.insert(letters[keep_indices], np.repeat(offsets[:-1], pad_lengths), 0)
    return alphabet, padded, offsets + lengths_to_offsets(pad_lengths)
