"""Score toxicity with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Per-coordinate learning rates let a rare slur gain weight from a few examples, and
L1 regularization produces sparse weights, so the model is small enough to broadcast.

Features are full 64-bit hashes. With only a few million hash buckets, long non-toxic texts would
collide with toxic words by chance. Memory is instead bounded by selecting only features that are
informative about the label. Feature values are sublinear term frequencies, ``1 + log(count)``,
without length normalization, so an insult isn't diluted by the surrounding text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    hash_strings,
    mix64,
    to_numpy_columns,
    lengths_to_offsets,
    pack_lists,
    lengths_to_row_indices,
    run_start_mask,
    run_offsets,
    unpack_lists,
)
from troylake.llm.documents import doc_id, deduplicate_by_id, sanitize_text
from troylake.llm.execution import (
    Columns,
    Workspace,
    map_partitions,
    map_texts,
    to_single_batch,
    prepare_python_tasks,
    slice_batch,
    repartition_to_cores,
)
from troylake.llm.text import split_words

_WORD_BYTE_MASK = np.array(
    [value > 127 or chr(value).isalnum() for value in range(256)]
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_STEM_LENGTHS = (3, 4, 6)
# Word pair distances: 1 gives bigrams; 2 and 3 give skip-grams that skip one or two words.
_SKIP_GRAM_DISTANCES = (1, 2, 3)
_REPEAT_COUNT_THRESHOLDS = (2, 3, 4)


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. A
    feature is selected if it is in the top ``max_features`` by document frequency among toxic
    examples and its G statistic against the label is at least ``min_evidence``. Shards of about
    ``shard_examples`` examples are trained in parallel and their optimizer states averaged.
    ``alpha``, ``beta``, ``l1`` and ``l2`` are the FTRL hyperparameters.
    """

    max_examples: int = 50_000
    max_features: int = 2**19
    min_evidence: float = 16.0
    shard_examples: int = 10_000
    epochs: int = 8
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted ``features`` hashes, their ``weights`` and an ``intercept``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on ``documents`` joined by ``doc_id`` to the 0/1 ``toxic`` column of ``labels``.

        Null labels are ignored, and conflicting labels resolve to toxic. With no training examples,
        every text scores 0.1.
        """
        with Workspace(documents.sparkSession) as workspace:
            examples_df = workspace.materialize(
                _sample_examples(documents, labels, config.max_examples)
            )
            num_examples, num_toxic = examples_df.agg(
                F.count("*"), F.count_if(F.col("toxic") == 1)
            ).first()
            prior_log_odds = math.log((num_toxic + 1) / (num_examples - num_toxic + 9))
            candidates = _select_candidate_features(examples_df, config.max_features)
            features = _select_informative_features(
                examples_df, candidates, num_examples, num_toxic, config.min_evidence
            )
            num_shards = max(math.ceil(num_examples / config.shard_examples), 1)
            weights = _fit_weights(
                examples_df, features, prior_log_odds, num_shards, config
            )
        nonzero_indices = np.flatnonzero(weights[:-1])
        return cls(
            features[nonzero_indices],
            weights[nonzero_indices],
            prior_log_odds + weights[-1],
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per row, including duplicate and null ids."""
        texts_df = repartition_to_cores(documents.select(doc_id(), "text"))
        return texts_df.select(
            "doc_id", self.probability(documents.sparkSession).alias("score")
        )

    def probability(self, spark: SparkSession, column: str = "text") -> Column:
        """Return the toxicity score of each full text in ``column``, treating nulls as empty."""
        prepare_python_tasks(spark)
        broadcast_model = spark.sparkContext.broadcast(
            (self.features, self.weights, self.intercept)
        )

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights, intercept = broadcast_model.value
            index = HashIndex(features)
            for texts in batches:
                margins = [np.empty(0)]
                for chunk in slice_batch(pa.record_batch({"text": texts})):
                    feature_counts = _count_features(chunk["text"], index)
                    contributions = weights[feature_counts.numbers] * _sublinear_tf(
                        feature_counts.counts
                    )
                    margins.append(
                        np.bincount(
                            feature_counts.owners, contributions, chunk.num_rows
                        )
                    )
                yield pa.array(_sigmoid(intercept + np.concatenate(margins)))

        return scores(sanitize_text(column))


class FtrlState:
    """FTRL-proximal optimizer state: adjusted gradient sums ``z``, squared gradient sums ``n``."""

    def __init__(self, z: np.ndarray, n: np.ndarray, config: TrainingConfig):
        self.z, self.n, self._rates = z, n, config

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, config = self.z[indices], self._rates
        soft_thresholded = np.clip(z, -config.l1, config.l1) - z
        return soft_thresholded / (
            (config.beta + np.sqrt(self.n[indices])) / config.alpha + config.l2
        )

    def learn(
        self, indices: np.ndarray, values: np.ndarray, label: int, offset: float
    ) -> None:
        """Apply one update for an example with ``values`` at the distinct feature ``indices``."""
        weights = self.weights(indices)
        n = self.n[indices]
        gradient = (_sigmoid(offset + weights @ values) - label) * values
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self._rates.alpha
        self.z[indices] += gradient - sigma * weights
        self.n[indices] = n + gradient**2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, stem, bigram and skip-gram occurrence.

    Words are lowercased runs of letters and digits. Stems are fixed-length word prefixes, which
    let the model generalize to inflections not seen in training.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    words, offsets = split_words(normalized, _WORD_BYTE_MASK)
    words = words.view(pa.string()).dictionary_encode()
    row_indices = lengths_to_row_indices(np.diff(offsets))
    vocabulary = words.dictionary
    word_ids = words.indices.to_numpy()
    left_hashes = hashes = hash_strings(vocabulary)[word_ids]
    feature_groups = [(row_indices, hashes)]
    for stem_length in _STEM_LENGTHS:
        stem_hashes = hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, stem_length))
        feature_groups.append(
            (row_indices, mix64(stem_hashes + np.uint64(stem_length))[word_ids])
        )
    for distance in _SKIP_GRAM_DISTANCES:
        left_hashes = left_hashes * GOLDEN_GAMMA
        same_row = row_indices[distance:] == row_indices[:-distance]
        feature_groups.append(
            (
                row_indices[distance:][same_row],
                (left_hashes[:-distance] + hashes[distance:])[same_row],
            )
        )
    return tuple(np.concatenate(column) for column in zip(*feature_groups))


class _FeatureCounts(NamedTuple):
    """Sparse (COO) ``counts`` by row index (``owners``) and feature index (``numbers``)."""

    owners: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


def _count_features(texts: pa.Array, index: HashIndex) -> _FeatureCounts:
    row_indices, hashes = _extract_features(texts)
    matches, feature_indices = index.find(hashes)
    pair_keys = np.sort((row_indices[matches] << 32) + feature_indices)
    is_run_start = run_start_mask(pair_keys)
    return _FeatureCounts(
        *np.divmod(pair_keys[is_run_start], 2**32), np.diff(run_offsets(is_run_start))
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    label = F.col("toxic").cast("int")
    valid_labels_df = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
    )
    valid_labels_df = valid_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = F.broadcast(
        valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts_df = deduplicate_by_id(documents.select("doc_id", "text"))
    return (
        repartition_to_cores(texts_df)
        .join(sampled_labels_df, "doc_id")
        .select(doc_id(), "toxic", sanitize_text())
    )


def _select_candidate_features(examples_df: DataFrame, max_features: int) -> np.ndarray:
    """Return the top features by document frequency among toxic examples, sorted by hash."""

    def extract_distinct_features(batch: pa.RecordBatch) -> Columns:
        row_indices, hashes = _extract_features(batch["text"])
        _, unique_indices = np.unique(
            hashes + mix64(row_indices.astype(np.uint64)), return_index=True
        )
        return {"feature": hashes[unique_indices].view(np.int64)}

    features_df = map_texts(
        examples_df.where(F.col("toxic") == 1),
        extract_distinct_features,
        "feature long",
    )
    doc_frequencies_df = (
        features_df.groupBy("feature").count().where(F.col("count") > 1)
    )
    top_features_df = (
        doc_frequencies_df.orderBy(F.desc("count"), "feature")
        .limit(max_features)
        .select("feature")
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _with_features(examples_df: DataFrame, features: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``toxic`` and each text's feature indices (``numbers``) and ``counts``."""
    broadcast_features = examples_df.sparkSession.sparkContext.broadcast(features)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = HashIndex(broadcast_features.value)
        for rows in (chunk for batch in batches for chunk in slice_batch(batch)):
            feature_counts = _count_features(rows["text"], index)
            offsets = lengths_to_offsets(
                np.bincount(feature_counts.owners, minlength=rows.num_rows)
            )
            yield {
                "doc_id": rows["doc_id"],
                "toxic": rows["toxic"],
                "numbers": pack_lists(feature_counts.numbers, offsets),
                "counts": pack_lists(feature_counts.counts, offsets),
            }

    schema = "doc_id long, toxic int, numbers array<int>, counts array<int>"
    return map_partitions(examples_df, vectorize, schema)


def _select_informative_features(
    examples_df: DataFrame,
    candidates: np.ndarray,
    num_examples: int,
    num_toxic: int,
    min_evidence: float,
) -> np.ndarray:
    """Select the candidates whose presence is associated with the label, using a G-test.

    A feature scores higher if the texts that repeat it are mostly toxic. This selects a slur that
    appears in few examples, but not a word that those examples share by chance.
    """

    def x_log_x(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x)).otherwise(0.0)

    def log_likelihood(positives: Column, total: Column) -> Column:
        return x_log_x(positives) + x_log_x(total - positives) - x_log_x(total)

    def g_statistic(min_count: int) -> Column:
        has_feature = F.col("counts") >= min_count
        doc_freq = F.count_if(has_feature)
        toxic_doc_freq = F.count_if(has_feature & (F.col("toxic") == 1))
        split_log_likelihood = log_likelihood(
            toxic_doc_freq, doc_freq
        ) + log_likelihood(num_toxic - toxic_doc_freq, num_examples - doc_freq)
        statistic = 2 * (
            split_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_examples))
        )
        return (
            statistic
            if min_count == 1
            else F.when(2 * toxic_doc_freq >= doc_freq, statistic).otherwise(0.0)
        )

    selected_df = (
        _with_features(examples_df, candidates)
        .select("toxic", F.inline(F.arrays_zip("numbers", "counts")))
        .groupBy(F.col("numbers").alias("number"))
        .agg(
            sum(map(g_statistic, _REPEAT_COUNT_THRESHOLDS), g_statistic(1)).alias(
                "evidence"
            )
        )
        .where(F.col("evidence") >= min_evidence)
    )
    return candidates[np.sort(selected_df.toArrow()["number"].to_numpy())]


def _fit_weights(
    examples_df: DataFrame,
    features: np.ndarray,
    prior_log_odds: float,
    num_shards: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Fit and return one weight per feature, followed by the bias term."""
    num_weights = len(features) + 1

    def train_shard(shard: pa.Table) -> pa.Table:
        batch = to_single_batch(shard.sort_by("doc_id"))
        (feature_indices, offsets), counts = (
            unpack_lists(batch["numbers"]),
            batch["counts"].flatten(),
        )
        row_ends = offsets[1:] + np.arange(1, len(offsets))
        feature_indices = np.split(
            np.insert(feature_indices.to_numpy(), offsets[1:], num_weights - 1),
            row_ends,
        )
        values = np.split(
            np.insert(_sublinear_tf(counts.to_numpy()), offsets[1:], 1), row_ends
        )
        labels = batch["toxic"].to_numpy()
        state = FtrlState(np.zeros(num_weights), np.zeros(num_weights), config)
        for epoch in range(config.epochs):
            for row in np.random.default_rng(epoch).permutation(batch.num_rows):
                state.learn(
                    feature_indices[row], values[row], labels[row], prior_log_odds
                )
        return pa.table({"number": np.arange(num_weights), "z": state.z, "n": state.n})

    def deterministic_mean(column: str) -> Column:
        """Average as decimals so the result does not depend on summation order."""
        return F.avg(F.col(column).cast("decimal(28, 12)")).cast("double").alias(column)

    averaged_state_df = (
        _with_features(examples_df, features)
        .groupBy(F.pmod(F.hash("doc_id"), F.lit(num_shards)).alias("shard"))
        .applyInArrow(train_shard, "number long, z double, n double")
        .groupBy("number")
        .agg(deterministic_mean("z"), deterministic_mean("n"))
    )
    feature_indices, z, n = to_numpy_columns(
        averaged_state_df.toArrow(), "number", "z", "n"
    )
    weights = np.zeros(num_weights)
    weights[feature_indices] = FtrlState(z, n, config).weights()
    return weights
