"""Byte-level BPE encoding and decoding from a given rank file, matching ``tiktoken``.

Merges run as a fold over each word's bytes, using Spark higher-order functions and a literal map
of ranks. Only distinct words are encoded: the most frequent words in the corpus are encoded once
and cached in a size-bounded lexicon, and the rest once per document that contains them. As a
result, only word counts are shuffled, never documents or tokens.

Encoding and decoding are both row-wise, so duplicate rows and null ids pass through. Null texts and
null token arrays are treated as empty. Special tokens are treated as ordinary text.
"""

import base64
import heapq
import io
import json
import os
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    HashIndex,
    hash_strings,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    lengths_to_row_indices,
    unpack_bytes,
    unpack_lists,
)
from troylake.llm.documents import doc_id, sanitize_text
from troylake.llm.execution import (
    Columns,
    Workspace,
    map_batches,
    map_partitions,
    repartition_to_cores,
)
from troylake.runtime.session import register_pickle_by_value
from troylake.runtime.sizing import get_task_count

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Size limit for the lexicon's words and their hashes. The lexicon is broadcast to every task.
LEXICON_BYTES = 16 * 2**20
# The fold is quadratic in word length, so longer words use a heap-based merge.
MAX_FOLD_BYTES = 256
_RANK_BUCKETS = 2**14
_LEXICON_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
_PAD = "--"
_PLACES, _NO_RANK = 2**10, 2**21 - 1


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which double as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if max(self.ranks.values()) >= _NO_RANK:
            raise ValueError(f"Ranks must be below {_NO_RANK:,}")

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    documents: DataFrame, vocabulary: Vocabulary, lexicon_bytes: int = LEXICON_BYTES
) -> DataFrame:
    """Tokenize each row and return ``doc_id, ids``. The lexicon size does not affect the result."""
    rank_map = _build_rank_map(vocabulary)
    words_col = F.regexp_extract_all("text", F.lit(f"(?U){vocabulary.pattern}"), 0)
    texts_df = repartition_to_cores(documents.select(doc_id(), sanitize_text()))
    words_df = texts_df.select("doc_id", words_col.alias("words"))
    compressed_lexicon = _build_compressed_lexicon(words_df, rank_map, lexicon_bytes)
    broadcast_lookups = documents.sparkSession.sparkContext.broadcast(
        (compressed_lexicon, vocabulary.ranks)
    )

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        (parts, ranks), lexicon = broadcast_lookups.value, None
        for batch in batches:
            lexicon = lexicon or _Lexicon(parts)
            yield _encode_known_words(batch, lexicon, ranks)

    schema = "doc_id long, runs array<array<int>>, gaps array<int>, rare array<binary>"
    partially_encoded_df = map_partitions(words_df, look_up_words, schema)
    ids = _let(
        _encode_words(F.col("rare"), rank_map),
        lambda rare_ids: F.zip_with(
            "runs",
            "gaps",
            lambda run, gap: F.coalesce(F.concat(run, F.get(rare_ids, gap)), run),
        ),
    )
    return partially_encoded_df.select("doc_id", F.flatten(ids).alias("ids"))


def decode_tokens(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null or unknown id raises an error."""
    tokens_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = F.lit(
        json.dumps(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )
    )
    # array_join only accepts strings. Casting between string and binary preserves the bytes.
    tokens = F.from_json(tokens_json, "array<binary>").cast("array<string>")
    unknown_id_error = F.raise_error("A token id is null or not in the vocabulary")

    def look_up_tokens(token_ids: Column, table: Column) -> Column:
        return F.transform(
            token_ids,
            lambda token_id: F.coalesce(F.get(table, token_id), unknown_id_error),
        )

    return F.coalesce(
        F.array_join(_with_hidden_literal(ids, tokens, look_up_tokens), ""), F.lit("")
    ).cast("binary")


def decode_tokens_with_arrow(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids like :func:`decode_tokens`, using an Arrow UDF.

    This is cheaper when the ids are sent to a Python worker anyway.
    """
    register_pickle_by_value()
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        token_ids, offsets = unpack_lists(id_lists)
        decoded_tokens = tokens.take(token_ids)
        if decoded_tokens.null_count:
            raise IndexError("A token id is null or not in the vocabulary")
        data, token_offsets = unpack_bytes(decoded_tokens)
        return pack_bytes(data, token_offsets[offsets])

    return decode_batch(ids)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _with_hidden_literal(
    value: Column, literal: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``body`` to a value and a large literal, keeping the literal out of query plan strings.

    A session retains several copies of the text of its last thousand plans. Spark prints only the
    first 25 arguments of a function, so a literal placed after 12 padding fields is truncated from
    that text and adds nothing to its memory use.
    """
    padding = [F.lit(0).alias(f"padding_{i}") for i in range(12)]
    fields = F.struct(value.alias("value"), *padding, literal.alias("table"))
    return _let(
        fields,
        lambda bound: _let(bound["table"], lambda table: body(bound["value"], table)),
    )


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a literal lookup table from hex-encoded token to rank.

    Spark map lookups are linear scans, so the literal is an array of small maps bucketed by hash.
    It is parsed from JSON, which the optimizer constant-folds into a single literal.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in vocabulary.ranks.items():
        token_hex = token.hex().upper()
        buckets[zlib.crc32(token_hex.encode()) % _RANK_BUCKETS][token_hex] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string, int>>")


def _encode_words(words: Column, rank_map: Column) -> Column:
    """Return the token ids of each word in an ``array<binary>`` column."""

    def encode_with_ranks(word_array: Column, buckets: Column) -> Column:
        def get_rank(token_hex: Column) -> Column:
            bucket = F.crc32(token_hex).bitwiseAND(_RANK_BUCKETS - 1)
            return F.try_element_at(buckets[bucket], token_hex)

        def encode_word(word: Column) -> Column:
            word_rank = get_rank(F.hex(word))
            padded = F.concat(F.lit(_PAD), F.hex(word), F.lit(_PAD))
            merged_ids = _let(
                padded, lambda word_hex: _merge_byte_pairs(word_hex, get_rank)
            )
            return F.when(word_rank.isNull(), merged_ids).otherwise(F.array(word_rank))

        return F.transform(word_array, encode_word)

    return _with_hidden_literal(words, rank_map, encode_with_ranks)


def _merge_byte_pairs(word_hex: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Apply BPE to a word: merge the leftmost lowest-ranked pair until no pair has a rank.

    Each part is packed into one integer. The high bits hold the rank of the part merged with the
    next one, and the low bits hold its start position. The minimum is therefore the next part to
    merge, and each step needs only two rank lookups. The padding at both ends never merges and
    ensures that every pair has neighbours.
    """

    def get_start(part: Column) -> Column:
        return part.bitwiseAND(_PLACES - 1)

    def pack_part(start: Column, pair_length: Column | int) -> Column:
        pair_rank = F.coalesce(
            get_rank(F.substring(word_hex, start, pair_length)), F.lit(_NO_RANK)
        )
        return pair_rank * _PLACES + start

    def merge_step(parts: Column, _: Column) -> Column:
        def merge_pair(right_idx: Column) -> Column:
            before, left, after, end = (
                get_start(F.get(parts, right_idx + i)) for i in (-2, -1, 1, 2)
            )
            updated = F.array(
                pack_part(before, after - before), pack_part(left, end - left)
            )
            head = F.slice(parts, 1, right_idx - 2)
            tail = F.slice(parts, right_idx + 2, _PLACES)
            return F.concat(head, updated, tail)

        min_part = F.array_min(parts)
        merged = _let(F.array_position(parts, min_part).cast("int"), merge_pair)
        return F.when(min_part < _NO_RANK * _PLACES, merged).otherwise(parts)

    def to_token_ids(parts: Column) -> Column:
        def get_token_id(part: Column, i: Column) -> Column:
            return get_rank(
                F.substring(
                    word_hex,
                    get_start(part),
                    get_start(F.get(parts, i + 2)) - get_start(part),
                )
            )

        return F.transform(F.slice(parts, 2, F.size(parts) - 3), get_token_id)

    positions = F.sequence(F.lit(1), F.length(word_hex) + 1, F.lit(2))
    iterations = F.array_repeat(F.lit(0), F.shiftright(F.length(word_hex), 1) - 3)
    return F.aggregate(
        iterations,
        F.transform(positions, lambda pos: pack_part(pos, 4)),
        merge_step,
        to_token_ids,
    )


def _build_compressed_lexicon(
    words_df: DataFrame, rank_map: Column, budget_bytes: int
) -> list[bytes]:
    """Encode the most frequent words that fit in ``budget_bytes`` and return compressed parts."""
    counts_df = (
        words_df.select(F.explode_outer("words").alias("word")).groupBy("word").count()
    )
    candidates_df = counts_df.where(
        (F.col("count") > 1) & (F.octet_length("word") <= MAX_FOLD_BYTES)
    )
    # Use a few thousand frequency buckets to avoid a sort. Salting with a hash splits up the large
    # low-frequency buckets.
    priority = F.floor(4 * F.log2("count")) * 16 + F.hash("word").bitwiseAND(15)
    with Workspace(words_df.sparkSession) as workspace:
        bucketed_df = workspace.materialize(
            candidates_df.select("word", priority.alias("priority"))
        )
        bucket_sizes = (
            bucketed_df.groupBy("priority")
            .agg(F.sum(F.octet_length("word") + 8))
            .collect()
        )
        selected_buckets = []
        for bucket, size in sorted(bucket_sizes, reverse=True):
            if size <= budget_bytes:
                selected_buckets.append(bucket)
                budget_bytes -= size
        selected_df = bucketed_df.where(
            F.col("priority").isin(selected_buckets)
        ).select(F.col("word").cast("binary"))
        repartitioned_df = selected_df.repartition(
            get_task_count(words_df.sparkSession)
        ).sortWithinPartitions("word")
        entries_df = repartitioned_df.withColumn(
            "ids", _encode_words(F.array("word"), rank_map)[0]
        )
        return [
            part
            for (part,) in map_batches(
                entries_df, _compress_lexicon_part, "part binary"
            ).collect()
        ]


def _compress_lexicon_part(rows: pa.RecordBatch) -> Columns:
    sink = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _LEXICON_SCHEMA, options=options) as writer:
        writer.write(rows.cast(_LEXICON_SCHEMA))
    return {"part": [sink.getvalue()]}


class _Lexicon:
    """Word-to-token-ids lookup, decompressed per task. It stays compressed between tasks."""

    def __init__(self, parts: list[bytes]):
        options = pa.ipc.IpcReadOptions(use_threads=False)
        batches = [
            batch
            for part in parts
            for batch in pa.ipc.open_stream(part, options=options)
        ]
        batches.append(pa.RecordBatch.from_pylist([], _LEXICON_SCHEMA))
        hashes = np.concatenate([hash_strings(batch["word"]) for batch in batches])
        self._order = np.argsort(hashes).astype(np.int32)
        self._index = HashIndex(hashes[self._order])
        self._entries = pa.concat_batches(batches)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the words found in the lexicon, and their token ids."""
        hits, positions = self._index.find(hash_strings(words))
        entries = self._entries.take(self._order[positions])
        exact_matches = np.flatnonzero(pc.equal(words.take(hits), entries["word"]))
        return hits[exact_matches], entries["ids"].take(exact_matches)


def _encode_known_words(
    rows: pa.RecordBatch, lexicon: _Lexicon, ranks: Mapping[bytes, int]
) -> Columns:
    """Encode the words that are in the lexicon or too long for the Spark fold.

    For each document, returns ``runs`` of token ids, the distinct ``rare`` words left to encode,
    and ``gaps``: the index of the rare word that follows each run except the last.
    """
    words, offsets = unpack_lists(rows["words"])
    words = words.cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary
    word_idx = words.indices.to_numpy()

    cached_idx, cached_ids = lexicon.find(distinct_words)
    long_idx = np.flatnonzero(
        pc.binary_length(distinct_words).to_numpy() > MAX_FOLD_BYTES
    )
    long_word_ids = [
        _heap_merge(word, ranks) for word in distinct_words.take(long_idx).to_pylist()
    ]
    # Entry 0 is an empty placeholder for rare words.
    entries = [pa.array([[], *long_word_ids], cached_ids.type), cached_ids]
    entry_idx = np.zeros(len(distinct_words), np.int64)
    entry_idx[np.append(long_idx, cached_idx)] = 1 + np.arange(
        len(long_idx) + len(cached_idx)
    )
    ids, id_offsets = unpack_lists(pa.concat_arrays(entries).take(entry_idx[word_idx]))

    gaps = np.flatnonzero(entry_idx[word_idx] == 0)
    gap_offsets = np.searchsorted(gaps, offsets)
    row_idx = lengths_to_row_indices(np.diff(gap_offsets))
    rare_keys, rare_idx = np.unique(
        (row_idx << 32) + word_idx[gaps], return_inverse=True
    )
    rare_offsets = lengths_to_offsets(
        np.bincount(rare_keys >> 32, minlength=rows.num_rows)
    )
    runs = pack_lists(ids, id_offsets[np.sort(np.append(offsets, gaps))])
    return {
        "doc_id": rows["doc_id"],
        "runs": pack_lists(runs, gap_offsets + np.arange(len(offsets))),
        "gaps": pack_lists(rare_idx - rare_offsets[row_idx], gap_offsets),
        "rare": pack_lists(distinct_words.take(rare_keys % 2**32), rare_offsets),
    }


def _heap_merge(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply the same merges as :func:`_merge_byte_pairs` using a heap, in near-linear time."""
    if word in ranks:
        return [ranks[word]]
    ends = {start: start + 1 for start in range(len(word))}
    starts = {end: start for start, end in ends.items()}
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_pair(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends.get(start)
        if ends.get(middle) == end:
            del ends[middle], starts[middle]
            ends[start], starts[end] = end, start
            push_pair(starts.get(start), end)
            push_pair(start, ends.get(end))
    return [ranks[word[start:end]] for start, end in ends.items()]
