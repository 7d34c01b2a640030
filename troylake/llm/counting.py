"""Corpus-wide frequency counts for each document's keys, such as shingle hashes.

A ``groupBy`` followed by a join would shuffle one row per word twice. Instead, documents are
hash-partitioned into blocks. Each block pre-aggregates its keys and shuffles the packed counts to
buckets by key. Each bucket sums the counts and returns totals only for keys that occur more than
once. This limits skew: even a hot key reaches its bucket at most once per block.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    HashIndex,
    mix64,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    run_start_mask,
    run_offsets,
    unpack_bytes,
)
from troylake.llm.execution import (
    Columns,
    Workspace,
    ddl_to_arrow_schema,
    to_single_batch,
    prepare_python_tasks,
    slice_batch,
)
from troylake.runtime.sizing import get_task_count

_BLOCK_BYTES = 4 * 2**20
_MIN_BLOCK_BYTES = 2**17
_PACKED_COUNTS_SCHEMA = (
    "block long, bucket long, high binary, low binary, counts array<long>"
)


class BlockCounts:
    """Lookup of corpus-wide counts for the keys in one block."""

    def __init__(self, global_counts: pa.Table):
        keys, counts, _ = _unpack_counts(to_single_batch(global_counts))
        order = np.argsort(keys)
        self._index = HashIndex(keys[order])
        self._counts = counts[order]

    def of(self, keys: np.ndarray) -> np.ndarray:
        counts = np.ones(len(keys), np.int64)
        hits, positions = self._index.find(mix64(keys))
        counts[hits] = self._counts[positions]
        return counts


class BlockedCorpus:
    """A corpus partitioned into blocks of a few megabytes.

    Rows must have a unique ``doc_id`` and a non-null ``text``.
    """

    def __init__(self, texts_df: DataFrame):
        self.n_documents, total_bytes = texts_df.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        total_bytes = total_bytes or 1
        min_blocks = min(
            get_task_count(texts_df.sparkSession),
            math.ceil(total_bytes / _MIN_BLOCK_BYTES),
        )
        self._n_blocks = max(math.ceil(total_bytes / _BLOCK_BYTES), min_blocks)
        self._texts = texts_df

    def map_with_counts(
        self,
        extract_keys: Callable[[pa.Array], np.ndarray],
        func: Callable[[pa.RecordBatch, BlockCounts], Columns],
        schema: str,
        workspace: Workspace,
    ) -> DataFrame:
        """Count 64-bit keys across the corpus, then apply ``func`` to each batch and its counts."""
        prepare_python_tasks(self._texts.sparkSession)
        n_buckets = self._n_blocks
        arrow_schema = ddl_to_arrow_schema(schema)

        def count_block_keys(block: pa.Table) -> pa.Table:
            key_arrays = [
                extract_keys(batch["text"])
                for batch in slice_batch(to_single_batch(block))
            ]
            keys, counts = np.unique(
                mix64(np.concatenate(key_arrays)), return_counts=True
            )
            buckets = (((keys >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int64)
            offsets = run_offsets(run_start_mask(buckets))
            block_ids = np.full(len(offsets) - 1, block["block"][0].as_py())
            return _pack_counts(block_ids, buckets[offsets[:-1]], keys, counts, offsets)

        def process_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            counts = BlockCounts(global_counts)
            results = (
                func(batch, counts) for batch in slice_batch(to_single_batch(block))
            )
            return pa.concat_tables(
                pa.Table.from_pydict(columns, arrow_schema) for columns in results
            )

        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self._n_blocks))
        blocks = self._texts.withColumn("block", block_id).groupBy("block")
        partial_counts_df = blocks.applyInArrow(count_block_keys, _PACKED_COUNTS_SCHEMA)
        global_counts_df = workspace.materialize(
            partial_counts_df.groupBy("bucket").applyInArrow(
                _aggregate_bucket_counts, _PACKED_COUNTS_SCHEMA
            )
        )
        return blocks.cogroup(global_counts_df.groupBy("block")).applyInArrow(
            process_block, schema
        )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    batch = to_single_batch(bucket)
    keys, counts, offsets = _unpack_counts(batch)
    _, group_ids = np.unique(keys, return_inverse=True)
    totals = np.bincount(group_ids, counts).astype(np.int64)[group_ids]
    is_repeated = totals > 1
    offsets = lengths_to_offsets(is_repeated)[offsets]
    global_counts = _pack_counts(
        batch["block"], batch["bucket"], keys[is_repeated], totals[is_repeated], offsets
    )
    return global_counts.filter(np.diff(offsets) > 0)


def _pack_counts(
    blocks: np.ndarray | pa.Array,
    buckets: np.ndarray | pa.Array,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    """Pack keys and counts into one row per block and bucket.

    The two high bytes of sorted keys barely vary, so they compress well in a separate column.
    """
    key_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)
    return pa.table(
        {
            "block": blocks,
            "bucket": buckets,
            "high": pack_bytes(key_bytes[:, 6:].ravel(), 2 * offsets),
            "low": pack_bytes(key_bytes[:, :6].ravel(), 6 * offsets),
            "counts": pack_lists(counts, offsets),
        }
    )


def _unpack_counts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (high, offsets), (low, _) = unpack_bytes(batch["high"]), unpack_bytes(batch["low"])
    keys = np.hstack([low.reshape(-1, 6), high.reshape(-1, 2)]).ravel().view("<u8")
    return keys, batch["counts"].flatten().to_numpy(), offsets // 2
