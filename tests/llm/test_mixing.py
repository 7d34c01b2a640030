from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpora import table
from troylake.llm.mixing import compute_capped_targets, cyclic_weights, mix_sources

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 5 + ["B", "a", "a", None]
ROWS = [(n, "word\t " * (n % 23), SOURCES[n % 9]) for n in range(400)] + [
    (400, "only three words", "é"),
    (401, None, "silent"),
    (402, "long " * 3000, "hot"),
]


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 1000, "b": 10, "c": 190, "d": 50}
    weights = {"a": 1, "b": 2, "c": 2}
    targets = compute_capped_targets(sizes, weights, Fraction(1250), 3)
    assert targets == {"a": 650, "b": 30, "c": 570, "d": 0}


def test_sources_meet_targets_in_evenly_interleaved_blocks(strained):
    docs = table(strained, [*ROWS, ROWS[5], (None, "no id", "a")], SCHEMA)
    mix = mix_sources(docs, cyclic_weights, block_words=8)
    usage = mix.usage().collect()
    pieces = mix.pieces.collect()

    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    weights = dict(zip(["B", "a", "hot", "silent", "é", None], [1, 2, 3, 1, 2, 3]))
    targets = compute_capped_targets(sizes, weights, Fraction(sizes.total()), 3)
    assert sorted(row.doc_id for row in usage) == list(range(len(ROWS)))
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert sum(row.taken for row in source_rows) == round(target)
        epochs = target // max(sizes[source], 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )

    blocks = defaultdict(list)
    for piece in sorted(pieces):
        blocks[piece.slot, piece.source] += range(
            piece.position, piece.position + piece.n_words
        )
    assert len({slot for slot, _ in blocks}) == len(blocks)
    assert all(
        positions == list(range(len(positions))) for positions in blocks.values()
    )
    assert sum(len(positions) != 8 for positions in blocks.values()) <= len(sizes)
    running_counts = Counter()
    for n_blocks, (_, source) in enumerate(blocks, 1):
        running_counts[source] += 1
        assert (
            abs(running_counts[source] - n_blocks * targets[source] / sizes.total()) < 5
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_pieces(docs, seed):
        weights = {"hot": 1, None: 1}
        return sorted(mix_sources(docs, weights, share=0.1, seed=seed).pieces.collect())

    baseline = collect_pieces(table(spark, ROWS, SCHEMA), 0)
    assert {piece.source for piece in baseline} == {"hot", None}
    assert baseline == collect_pieces(
        table(spark, ROWS[::-1], SCHEMA).repartition(5), 0
    )
    assert baseline != collect_pieces(table(spark, ROWS, SCHEMA), 1)


@pytest.mark.parametrize(
    "rows", [[], [(0, None, None), (1, " ", "a")]], ids=["empty", "no words"]
)
def test_input_without_words_yields_empty_mix(spark, rows):
    mix = mix_sources(table(spark, rows, SCHEMA), cyclic_weights)
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.whole_copies().isEmpty()
