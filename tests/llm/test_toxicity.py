"""Tests for the toxicity classifier. Nonsense words stand in for toxic terms."""

import numpy as np
import pytest

from tests.llm.corpora import make_documents, random_text, table
from troylake.llm.toxicity import FtrlState, ToxicityModel, TrainingConfig

LABELS_SCHEMA = "doc_id long, toxic int"
TRAINING_CONFIG = TrainingConfig(shard_examples=300)


def example(number: int) -> tuple[str, int]:
    """Return a synthetic ``(text, label)`` pair.

    ``zork`` is always toxic; ``quux`` is toxic only when it appears two words after ``yuu``.
    """
    filler = random_text(-number - 1, 1)
    phrases = [
        "zork",
        f"yuu {filler} quux",
        f"quux {filler} yuu",
        "quux",
        "yuu",
        *[""] * 5,
    ]
    return f"{random_text(number, 20)} {phrases[number % 10]}", int(number % 10 < 2)


def fit(spark, config=TRAINING_CONFIG, partitions=2):
    texts, labels = zip(*map(example, range(600)))
    edge_case_labels = [(5, None), (0, 0), (None, 1), (10_000, 1)]
    labels_df = table(
        spark, [*enumerate(labels), *edge_case_labels], "doc_id long, mark int"
    )
    labels_df = labels_df.drop("toxic").withColumnRenamed("mark", "toxic")
    return ToxicityModel.fit(
        make_documents(spark, texts).repartition(partitions), labels_df, config
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit(spark)


def score_texts(spark, model, texts):
    return [row.score for row in model.score(make_documents(spark, texts)).collect()][
        : len(texts)
    ]


def test_classifies_held_out_texts_using_words_and_skip_grams(spark, model):
    texts, labels = zip(*map(example, range(1000, 1200)))
    assert [int(score >= 0.3) for score in score_texts(spark, model, texts)] == list(
        labels
    )
    assert len(model.features) < 50


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = random_text(7, 100_000)
    texts = [f"{long_text} zork", "«ZORK»!", "zorkish", long_text, None, ""]
    scores = score_texts(spark, model, texts)
    assert [score >= 0.3 for score in scores] == [True, True, True, False, False, False]
    assert 0 < scores[-1] == scores[-2]


def test_partitioning_does_not_change_the_model(strained, model):
    assert np.array_equal(fit(strained, partitions=5).weights, model.weights)


def test_empty_training_set_predicts_non_toxic(spark):
    model = ToxicityModel.fit(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_texts(spark, model, ["zork", None]) == pytest.approx([0.1, 0.1])
    assert model.score(make_documents(spark, [])).isEmpty()


def test_ftrl_weight_is_zero_until_accumulated_gradient_exceeds_l1():
    state = FtrlState(
        np.zeros(2), np.zeros(2), TrainingConfig(alpha=1, beta=1, l1=0.75, l2=0)
    )
    state.learn(np.array([0, 1]), np.ones(2), 1, 0)
    assert state.weights().tolist() == [0, 0]
    state.learn(np.array([0]), np.ones(1), 1, 0)
    assert state.weights().tolist() == pytest.approx([0.25 / (1 + 0.5**0.5), 0])
