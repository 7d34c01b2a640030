"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
packed into blocks with a fixed word count. Slot ``i`` is assigned to the source whose cumulative
weight interval contains the fractional part of ``i`` times the golden ratio, and a source's
``n``-th slot receives its ``n``-th block. Any contiguous range of the mix is therefore within a few
blocks of the target proportions, which random sampling achieves only in expectation.

A document's size is its word count, split on ASCII whitespace. Null and empty texts have size 0 and
are never sampled. A null source is treated as a separate source. For duplicate and null ids, see
:func:`troylake.llm.documents.deduplicate_by_id`. Empty input produces an empty mix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from troylake.llm.arrays import GOLDEN_GAMMA
from troylake.llm.documents import doc_id, deduplicate_by_id
from troylake.llm.execution import (
    Columns,
    ddl_to_arrow_schema,
    persist_result,
    map_batches,
    repartition_to_cores,
)
from troylake.llm.text import WORD_PATTERN

Source = str | None
Weights = Mapping[Source, float]

# Weights are job configuration, so the source list must fit on the driver. This limit is enforced.
MAX_SOURCES = 100_000
_SOURCE_SCHEMA = "source_no int, source string, source_size long, target double, quota long, shards long"


@dataclass(frozen=True)
class MixResult:
    """The output of :func:`mix_sources` and the documents it was sampled from.

    ``pieces`` has one row per document fragment in a block: the block's ``slot``, the ``position``
    within it, ``doc_id``, ``source``, ``epoch``, ``first_word`` and ``n_words``. Read it ordered by
    slot and position; slot numbers have a few gaps near the end. ``sizes`` has
    ``doc_id, source, size, source_size, target`` for every document.
    """

    pieces: DataFrame
    sizes: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with each document's sampled word count (``taken``) and ``first_slot``."""
        doc_usage = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sizes.join(doc_usage, "doc_id", "left").fillna({"taken": 0})

    def whole_copies(self) -> DataFrame:
        """Return one ``doc_id`` row per sampled copy. Partial copies of at least half count."""
        n_copies = F.round(F.try_divide("taken", "size")).cast("int")
        return self.usage().select(
            F.explode(F.array_repeat("doc_id", n_copies)).alias("doc_id")
        )


def cyclic_weights(sources: Sequence[Source]) -> Weights:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in the given order."""
    return {source: i % 3 + 1 for i, source in enumerate(sources)}


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixResult:
    """Sample ``share`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    callable that builds one from the sources, sorted by code point with nulls last. Each source
    contributes its target rounded to the nearest word, and no document is sampled more than
    ``max_epochs`` times. The result is deterministic for a given seed and set of rows, regardless
    of row order or partitioning.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    texts = repartition_to_cores(
        deduplicate_by_id(documents).select("doc_id", "source", "text")
    )
    sizes = persist_result(
        texts.select(doc_id(), F.col("source").cast("string"), size.alias("size"))
    )

    totals = _collect_source_totals(sizes)
    word_counts = {source: n_words for source, (n_words, _) in totals.items()}
    weights = weights(list(word_counts)) if callable(weights) else weights
    targets = compute_capped_targets(
        word_counts, weights, Fraction(share) * sum(word_counts.values()), max_epochs
    )
    quotas = [round(targets[source]) for source in word_counts]
    source_columns = {
        "source_no": range(len(word_counts)),
        "source": list(word_counts),
        "source_size": list(word_counts.values()),
        "target": [float(targets[source]) for source in word_counts],
        "quota": quotas,
        "shards": [math.isqrt(n_docs) for _, n_docs in totals.values()],
    }
    sources = spark.createDataFrame(
        pa.table(source_columns, schema=ddl_to_arrow_schema(_SOURCE_SCHEMA))
    )
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "listed"))
    sizes = sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("listed")))

    blocks = _pack_blocks(sizes, block_words, seed)
    pieces = blocks.join(
        _schedule_blocks(sources, quotas, block_words), ["source_no", "block"]
    )
    return MixResult(
        pieces.select(
            "slot", "position", "doc_id", "source", "epoch", "first_word", "n_words"
        ),
        sizes.select("doc_id", "source", "size", "source_size", "target"),
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's ``max_epochs`` cap."""
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        cap = Fraction(max_epochs * sizes[source])
        targets[source] = min(budget * active_weights[source] / remaining_weight, cap)
        budget = budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def _collect_source_totals(sizes: DataFrame) -> dict[Source, tuple[int, int]]:
    """Collect word and document counts per source, sorted by code point with nulls last."""
    rows = (
        sizes.groupBy("source").agg(F.sum("size"), F.count("*")).take(MAX_SOURCES + 1)
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh {MAX_SOURCES:,} sources; group them into fewer first"
        )
    rows.sort(key=lambda row: (row.source is None, row.source))
    return {source: (n_words, n_docs) for source, n_words, n_docs in rows}


def _with_start_offset(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` per source, by ``shard`` and ``order_by``.

    One window runs within each shard and another over the shard totals, so no single task has to
    process an entire source.
    """
    keys = ["source_no", "shard"]
    source_window = Window.partitionBy("source_no").orderBy("shard")
    shard_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shard_totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    shard_offsets = shard_totals.select(
        *keys, (F.sum("size").over(source_window) - F.col("size")).alias("base")
    )
    start = F.col("base") + F.sum("size").over(shard_window) - F.col("size")
    return df.join(shard_offsets, keys).withColumn("start", start)


def _pack_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and pack it into blocks, up to its quota."""
    n_epochs = F.ceil(F.col("quota") / F.col("source_size")).cast("int")
    shuffled = (
        sizes.where((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_epochs - 1)))
        .withColumn("draw", F.xxhash64("doc_id", "epoch", F.lit(seed)))
        .withColumn(
            "shard", F.col("epoch") * F.col("shards") + F.pmod("draw", "shards")
        )
    )
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    block_ids = F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        _with_start_offset(shuffled, "draw", "doc_id")
        .where(start < end)
        .withColumn("block", F.explode(block_ids))
        .withColumn("position", piece_start - block_start)
        .withColumn("first_word", piece_start - start)
        .withColumn("n_words", F.least(end, block_start + block_words) - piece_start)
    )


def _schedule_blocks(
    sources: DataFrame, quotas: Sequence[int], block_words: int
) -> DataFrame:
    """Assign every block to a slot, returning ``slot, source_no, block``.

    The golden-ratio sequence may give a source a few more or fewer slots than it has blocks.
    Surplus slots match no block, and overflow blocks are appended at the end.
    """
    n_blocks = np.array([-(-quota // block_words) for quota in quotas], np.int64)
    n_slots = int(n_blocks.sum())
    slots = _assign_golden_ratio_slots(sources.sparkSession, n_blocks).withColumns(
        {
            "shard": F.floor(F.col("slot") / max(math.isqrt(n_slots), 1)),
            "size": F.lit(1),
        }
    )
    ranked = _with_start_offset(slots, "slot").select(
        "slot", "source_no", F.col("start").alias("block")
    )

    n_assigned = F.coalesce("count", F.lit(0))
    n_required = F.ceil(F.col("quota") / block_words)
    overflow = (
        sources.join(slots.groupBy("source_no").count(), "source_no", "left")
        .where(n_assigned < n_required)
        .select(
            "source_no",
            F.posexplode(F.sequence(n_assigned, n_required - 1)).alias("turn", "block"),
        )
    )
    overflow_slot = (
        F.lit(n_slots).cast("long") + F.col("turn") * len(quotas) + F.col("source_no")
    )
    return ranked.unionByName(
        overflow.select(overflow_slot.alias("slot"), "source_no", "block")
    )


def _assign_golden_ratio_slots(spark: SparkSession, n_blocks: np.ndarray) -> DataFrame:
    """Return ``slot, source_no``, using 64-bit fixed-point arithmetic to avoid drift on long mixes."""
    n_slots = int(n_blocks.sum())
    cumulative_weights = np.cumsum(n_blocks) / max(n_slots, 1)

    def assign_sources(batch: pa.RecordBatch) -> Columns:
        slots = batch["id"].to_numpy()
        points = ((slots.astype(np.uint64) * GOLDEN_GAMMA) >> 11) / 2**53
        return {
            "slot": slots,
            "source_no": np.searchsorted(cumulative_weights, points, "right"),
        }

    return map_batches(spark.range(n_slots), assign_sources, "slot long, source_no int")
