"""Exact deduplication by deterministic block naming, unaffected by hash collisions.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
id (the ``name`` column). Adjacent pairs of ids are then assigned ids in the same way, level by
level, until each document has a single id (Karp, Miller and Rosenberg, 1972). Two documents get the
same identity if and only if their texts are equal. The text is shuffled once, as one row per block;
later levels shuffle only integers.

Texts are compared after ASCII-only lowercasing, and null text is treated as empty. For duplicate
and null ids, see :func:`troylake.llm.documents.deduplicate_by_id`. Empty input gives empty output.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troylake.llm.documents import to_binary_texts
from troylake.llm.execution import Columns, Workspace, persist_result, map_batches
from troylake.operators.joins import union_all

BLOCK_BYTES = 4096
HOT_KEY_THRESHOLD = 1000
# Values are sorted within shards. An id combines rank and shard, independent of cluster size.
_NUM_SHARDS = 2**20
_MAX_LEVELS = 64


def find_exact_duplicates(
    documents: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    hot_copies: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Group documents with identical text and mark the largest ``doc_id`` in each group as kept.

    Returns one row per document with ``doc_id``, ``identity`` (the id of its text within this
    corpus), ``keep_id`` (the retained document), ``group_size`` and a ``kept`` flag. Values with
    more than ``hot_copies`` copies are deduplicated before sorting to avoid skew; this does not
    affect the groups.
    """
    with Workspace(documents.sparkSession) as workspace:
        blocks_df = _split_into_blocks(normalize_texts(documents), block_bytes)
        text_ids_df = workspace.materialize(
            _compute_text_ids(blocks_df, hot_copies, workspace)
        )
        groups_df = text_ids_df.groupBy("identity").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        joined_df = text_ids_df.join(workspace.materialize(groups_df), "identity")
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return persist_result(
            joined_df.select("doc_id", "identity", "keep_id", "group_size", is_kept)
        )


def normalize_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with the text as ASCII-lowercased bytes for comparison."""

    def lowercase_batch(batch: pa.RecordBatch) -> Columns:
        lowercased = pc.ascii_lower(batch["text"].cast(pa.string(), safe=False))
        return {"doc_id": batch["doc_id"], "text": lowercased}

    return map_batches(
        to_binary_texts(documents), lowercase_batch, "doc_id long, text binary"
    )


def _split_into_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into ``doc_id, last, position, value``. Empty text yields one empty block."""
    last_position = F.floor(
        F.greatest(F.length("text") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last_position),
        lambda position: F.substring("text", position * block_bytes + 1, block_bytes),
    )
    exploded_blocks = F.posexplode(blocks).alias("position", "value")
    return texts_df.withColumn("last", last_position).select(
        "doc_id", "last", exploded_blocks
    )


def _compute_text_ids(
    blocks_df: DataFrame, hot_copies: int, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id, identity``, where the identity encodes a document's final id and level."""
    completed_dfs = []
    pending_df = workspace.materialize(_with_shard_hash(blocks_df))
    max_position = pending_df.agg(F.max("last")).first()[0] or 0
    for level in range(max_position.bit_length() + 1):
        pairs_df = workspace.materialize(
            _with_shard_hash(
                _pair_adjacent_ids(_assign_value_ids(pending_df, hot_copies, workspace))
            )
        )
        is_complete = F.shiftright("last", level) == 0
        identity = F.col("value.left") * _MAX_LEVELS + level
        completed_dfs.append(
            pairs_df.where(is_complete).select("doc_id", identity.alias("identity"))
        )
        pending_df = pairs_df.where(~is_complete)
    return union_all(completed_dfs)


def _with_shard_hash(df: DataFrame) -> DataFrame:
    """Add a hash of each value. It is used only for partitioning, never to decide equality."""
    return df.withColumn("hash", F.xxhash64("value"))


def _assign_value_ids(
    df: DataFrame, hot_copies: int, workspace: Workspace
) -> DataFrame:
    """Assign a unique id to each distinct value, in the ``name`` column."""
    hot_keys_df = workspace.materialize(
        df.groupBy("hash").count().where(F.col("count") > hot_copies)
    )
    if hot_keys_df.isEmpty():
        return _rank_within_shards(df)
    hot_df = df.join(hot_keys_df, "hash", "left_semi")
    cold_df = df.join(hot_keys_df, "hash", "left_anti")
    hot_ids_df = _rank_within_shards(
        hot_df.select("hash", "value").distinct()
    ).withColumn("name", -F.col("name"))
    return _rank_within_shards(cold_df).unionByName(
        hot_df.join(workspace.materialize(hot_ids_df), ["hash", "value"])
    )


def _rank_within_shards(df: DataFrame) -> DataFrame:
    shard = F.pmod("hash", F.lit(_NUM_SHARDS))
    rank = F.dense_rank().over(Window.partitionBy(shard).orderBy("value"))
    return df.withColumn("name", rank.cast("long") * _NUM_SHARDS + shard)


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's values. Id 0 is reserved for a missing right half."""
    pair_fields = [
        F.sum(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0)
        ).alias(side)
        for parity, side in enumerate(["left", "right"])
    ]
    position = F.shiftright("position", 1).alias("position")
    return ids_df.groupBy("doc_id", "last", position).agg(
        F.struct(*pair_fields).alias("value")
    )
