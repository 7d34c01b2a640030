import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents, random_text, table
from troylake.llm.language_id import HypervectorEncoder, LanguageModel

SCHEMA = "text string, lang string"
# Synthetic languages. The first two differ only in letter order.
EXAMPLES = [
    ("abc bca cab " * 9, "up"),
    ("cba acb bac " * 9, "down"),
    (random_text(1, 300, "αβγδ"), "el"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(None, "null"), ("123", "digits"), ("abc", None)]
    return LanguageModel.fit(table(spark, EXAMPLES * 2 + invalid_rows, SCHEMA))


def test_fit_ignores_examples_without_letters_or_label(model):
    assert model.languages == ("down", "el", "up")


def test_predict_classifies_every_row_using_full_text(spark, model):
    mixed_language_text = "abc " * 1000 + "cba " * 200_000
    texts = [
        "ABC, bca!",
        "bac",
        random_text(2, 9, "ΑΒΓΔ"),
        mixed_language_text,
        None,
        "",
        "12 %\0🙂",
    ]
    predictions = model.predict(make_documents(spark, texts)).collect()
    assert [
        row.lang_pred for row in predictions
    ] == "up down el down und und und up up".split()
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    model = LanguageModel.fit(table(spark, [("same", "b"), ("same", "a")], SCHEMA))
    assert model.predict(make_documents(spark, ["same"])).first()[1:] == ("a", 1)


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(table(spark, [], SCHEMA))
    assert model.predict(make_documents(spark, ["text"])).first()[1:] == ("und", 0)
    assert model.predict(make_documents(spark, [])).isEmpty()


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def encode_profile(text, n):
        return HypervectorEncoder(n=n).bundle(pa.array([text]), np.array([0]))[0]

    # With n = 1, a profile is the sum of the letter vectors plus a leading and a trailing space.
    a, b = (
        encode_profile(letter * 2, 1) - encode_profile(letter, 1) for letter in "ab"
    )
    letter_vectors = {"a": a, "b": b, " ": (encode_profile("a", 1) - a) / 2}
    trigrams = [" ab", "ab ", "b a", " a "]
    trigram_vectors = [
        np.roll(letter_vectors[x], 2)
        * np.roll(letter_vectors[y], 1)
        * letter_vectors[z]
        for x, y, z in trigrams
    ]
    assert np.array_equal(encode_profile("Ab, a", 3), sum(trigram_vectors))
