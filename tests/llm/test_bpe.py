import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpora import make_documents, make_repetitive_texts, random_text
from troylake.llm import bpe
from troylake.llm.queries import RANK_FILE

TEXT_FRAGMENTS = [
    *"aeth'sS 1\t\n\r.é語🙂\0\x1c\x85\xa0 　٣²",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]
TEXTS = [
    "It's a test, isn't it?  Yes:\n\n\t12345 times.",
    None,
    "",
    *(letter * size for letter in "a é" for size in (127, 128, 129, 255, 256, 257)),
    random_text(1, 20_000).replace(" ", ""),
    random_text(2, 20_000, "aeth"),
    *make_repetitive_texts(3, TEXT_FRAGMENTS, 300, 30),
]


def make_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "",
        pat_str=vocabulary.pattern,
        mergeable_ranks=dict(vocabulary.ranks),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(RANK_FILE)


@pytest.mark.parametrize(
    ("texts", "lexicon_bytes"),
    [(TEXTS, 5000), (TEXTS, 0), ([], 9)],
    ids=["mixed", "rare", "empty"],
)
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, texts, lexicon_bytes
):
    reference_encoding = make_tiktoken_encoding(vocabulary)
    docs = make_documents(spark, texts)
    encoded_df = bpe.encode(docs, vocabulary, lexicon_bytes)
    actual = encoded_df.withColumn(
        "text", bpe.decode_tokens(F.col("ids"), vocabulary)
    ).collect()
    input_rows = [(row.doc_id, row.text or "") for row in docs.collect()]
    assert actual == [
        (doc_id, reference_encoding.encode_ordinary(text), text.encode())
        for doc_id, text in input_rows
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost(spark):
    merges = {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    vocabulary = bpe.Vocabulary(
        {bytes([value]): value for value in range(256)} | merges
    )
    docs = spark.createDataFrame(
        list(enumerate(["abc", "aaa", "xyz", "xyzz"])), ["doc_id", "text"]
    )
    actual = [row.ids for row in bpe.encode(docs, vocabulary).collect()]
    assert actual == [[97, 256], [258, 97], [259], list(b"xyzz")]


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(
    spark, vocabulary
):
    def decode(ids):
        df = spark.createDataFrame([(ids,)], "ids array<int>")
        return df.select(
            bpe.decode_tokens(F.col("ids"), vocabulary).alias("text")
        ).first()[0]

    assert decode(None) == b""
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode([10**6])


def test_vocabulary_is_not_inlined_in_explain_output(spark, vocabulary, capsys):
    encoded_df = bpe.encode(make_documents(spark, ["a"]), vocabulary)
    encoded_df.withColumn("text", bpe.decode_tokens(F.col("ids"), vocabulary)).explain(
        "formatted"
    )
    assert len(capsys.readouterr().out) < 20_000


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
