"""Main-text extraction with a recurrent block labeller.

A bidirectional LSTM takes the tag-path and hashed-word features of a page's leaf blocks and
classifies each block using the whole page as context (Leonhardt, Anand and Khosla, "Boilerplate
Removal using a Neural Sequence Labeling Model", 2020).

No manual labels are needed. The model trains on a bounded sample of the crawl, with weak labels
derived from each page's markup. Data augmentation rearranges the examples and often strips that
markup, so the model also learns from a block's length, link density and neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.llm.arrays import lengths_to_offsets
from troylake.llm.bilstm import BiLstm, ExampleBatch
from troylake.llm.documents import sanitize_text
from troylake.llm.execution import Columns, map_texts, repartition_to_cores
from troylake.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PATH_SIZE,
    VECTOR_SIZE,
    vectorize_blocks,
    extract_leaf_blocks,
    derive_content_labels,
)

_Page = tuple[np.ndarray, np.ndarray]
# Ways to mark up the article region of an augmented training example.
_REGION_MARKUP_VARIANTS = ("as given", "as given", "also main", "main", "none")
_LONG_ARTICLE_BLOCKS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training samples up to ``max_pages`` pages by hash, and up to ``max_blocks`` blocks each."""

    max_pages: int = 512
    max_blocks: int = 48
    hidden_size: int = 24
    steps: int = 500
    batch_pages: int = 16
    seed: int = 0


@dataclass(frozen=True)
class BlockLabeller:
    network: BiLstm

    @classmethod
    def fit(
        cls, pages: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "BlockLabeller":
        """Train on the ``html`` column. If no sampled page has text, the model keeps all blocks."""
        examples = _sample_labelled_pages(pages, config)
        rng = np.random.default_rng(config.seed)
        network = BiLstm.untrained(VECTOR_SIZE, config.hidden_size, rng)
        if examples:
            network.fit(
                _generate_batches(examples, config.batch_pages, rng), config.steps
            )
        else:
            network.parameters["intercept"][:] = np.inf
        return cls(network)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Classify all blocks in each row's ``html`` and return ``page_id, url, text``.

        The text consists of the content blocks in document order, joined by blank lines. It is
        empty if the page is null or has no content. Duplicate rows and null ids pass through.
        """
        network = self.network

        def extract_batch(batch: pa.RecordBatch) -> Columns:
            blocks_by_page = [
                extract_leaf_blocks(html) for html in batch["text"].to_pylist()
            ]
            offsets = lengths_to_offsets([len(blocks) for blocks in blocks_by_page])
            vectors = vectorize_blocks(
                [block for blocks in blocks_by_page for block in blocks]
            )
            content_masks = np.split(
                network.logits(vectors, offsets) > 0, offsets[1:-1]
            )
            texts = [
                "\n\n".join(
                    block.text for block, is_content in zip(*page) if is_content
                )
                for page in zip(blocks_by_page, content_masks)
            ]
            return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

        key_cols = F.col("page_id").cast("long"), F.col("url").cast("string")
        html_df = repartition_to_cores(pages.select(*key_cols, sanitize_text("html")))
        return map_texts(
            html_df, extract_batch, "page_id long, url string, text string", size=2**20
        )


def _sample_labelled_pages(pages: DataFrame, config: TrainingConfig) -> list[_Page]:
    """Return block vectors and labels for a deterministic sample of distinct pages."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        vectors, labels = [], []
        for page_hash, html in zip(
            batch["draw"].to_pylist(), batch["text"].to_pylist()
        ):
            page_vectors = vectorize_blocks(extract_leaf_blocks(html))
            shuffled_idx = np.random.default_rng(abs(page_hash)).permutation(
                len(page_vectors)
            )
            sampled_idx = np.sort(shuffled_idx[: config.max_blocks])
            vectors.append(page_vectors[sampled_idx].tobytes())
            labels.append(derive_content_labels(page_vectors)[sampled_idx].tobytes())
        return {"draw": batch["draw"], "vectors": vectors, "labels": labels}

    html_df = pages.select(sanitize_text("html"))
    html_df = html_df.withColumn("draw", F.xxhash64("text", F.lit(config.seed)))
    sampled_hashes_df = (
        html_df.select("draw").distinct().orderBy("draw").limit(config.max_pages)
    )
    sample_df = html_df.join(
        F.broadcast(sampled_hashes_df), "draw", "left_semi"
    ).distinct()
    rows = sorted(
        map_texts(
            sample_df, label_batch, "draw long, vectors binary, labels binary"
        ).collect()
    )
    return [
        (
            np.frombuffer(vectors, np.float32).reshape(-1, VECTOR_SIZE),
            np.frombuffer(labels, bool),
        )
        for _, vectors, labels in rows
        if labels
    ]


def _generate_batches(
    pages: list[_Page], batch_size: int, rng: np.random.Generator
) -> Iterator[ExampleBatch]:
    """Yield batches of augmented pages, lengthening every eighth batch to simulate long pages."""
    for step in count():
        batch = [
            _augment_page(pages[i], rng)
            for i in rng.integers(len(pages), size=batch_size)
        ]
        if step % 8 == 0:
            batch = [_stretch_page(page) for page in batch]
        vectors, labels = zip(*batch)
        offsets = lengths_to_offsets([len(page_labels) for page_labels in labels])
        yield ExampleBatch(np.concatenate(vectors), offsets, np.concatenate(labels))


def _stretch_page(page: _Page) -> _Page:
    vectors, labels = page
    repeats = np.where(
        labels, math.ceil(_LONG_ARTICLE_BLOCKS / max(labels.sum(), 1)), 1
    )
    return np.repeat(vectors, repeats, axis=0), np.repeat(labels, repeats)


def _augment_page(page: _Page, rng: np.random.Generator) -> _Page:
    """Randomize a page's layout and markup to simulate a different site."""
    keep_boilerplate_flag = rng.random() < 0.8
    markup_variant = rng.choice(_REGION_MARKUP_VARIANTS)
    vectors, labels = _randomize_layout(page, rng)
    # Comments and teasers resemble article text, differing only in being marked as boilerplate or
    # lying outside the article region.
    if keep_boilerplate_flag and rng.random() < 0.5:
        positions = rng.integers(len(labels) + 1, size=rng.integers(1, 6))
        vectors, labels = _insert_hard_negatives(
            (vectors, labels), positions, {FURNITURE: 1}, rng
        )
    if (
        markup_variant != "none"
        and vectors[labels, ARTICLE].any()
        and rng.random() < 0.5
    ):
        positions = rng.choice([0, len(labels)], size=rng.integers(1, 6))
        vectors, labels = _insert_hard_negatives(
            (vectors, labels), positions, {ARTICLE: 0}, rng
        )

    vectors[:, FURNITURE] *= keep_boilerplate_flag
    if markup_variant == "also main":
        vectors[:, MAIN] = np.maximum(vectors[:, MAIN], vectors[:, ARTICLE])
    elif markup_variant == "main" and vectors[:, ARTICLE].any():
        vectors[:, MAIN], vectors[:, ARTICLE] = vectors[:, ARTICLE], 0
    elif markup_variant == "none":
        vectors[:, [ARTICLE, MAIN]] = 0
    if rng.random() < 0.8:
        # Apply dropout and noise to simulate different tags and class names.
        tag_features = vectors[:, FURNITURE + 1 : PATH_SIZE]
        tag_features *= rng.random(tag_features.shape[1]) < 0.5
        tag_features[rng.random(tag_features.shape) < 0.01] = 1
        tag_features[:, rng.random(tag_features.shape[1]) < 0.02] = 1
    return vectors, labels


def _insert_hard_negatives(
    page: _Page,
    positions: np.ndarray,
    feature_overrides: dict[int, int],
    rng: np.random.Generator,
) -> _Page:
    """Insert copies of random blocks with ``feature_overrides`` applied, labelled non-content."""
    vectors, labels = page
    negatives = vectors[rng.integers(len(labels), size=len(positions))]
    negatives[:, list(feature_overrides)] = list(feature_overrides.values())
    return np.insert(vectors, positions, negatives, axis=0), np.insert(
        labels, positions, False
    )


def _randomize_layout(page: _Page, rng: np.random.Generator) -> _Page:
    """Copy a page, resampling the non-content blocks around the article with probability 0.5."""
    vectors, labels = page
    order = np.arange(len(labels))
    negative_idx = np.flatnonzero(~labels)
    if 0 < len(negative_idx) < len(labels) and rng.random() < 0.5:
        before, after = (
            rng.choice(negative_idx, rng.geometric(0.25) - 1) for _ in range(2)
        )
        order = np.concatenate([before, np.flatnonzero(labels), after])
    return vectors[order], labels[order]
