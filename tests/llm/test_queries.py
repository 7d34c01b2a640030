"""Tests for the predefined queries and the corpus pipeline, on sample and synthetic data."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import random_text, table
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_repeats import as_bytes, brute_force_repeats
from troylake.llm import bpe, queries

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


def column(folder: str, table_name: str, column_name: str) -> dict:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.nearest_vectors, queries.repeated_words]
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(
            queries.get_reference_sql(query.__name__)
        ).to_arrow_table()
    actual = query(spark, folder).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_repeated_bytes_matches_brute_force(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    texts = column(folder, "documents", "text")
    removals = brute_force_repeats(as_bytes(texts.values()), 400, keep_first=False)
    expected = [
        (doc_id, n_bytes, n_bytes - len(retained), len(spans), sha256(bytes(retained)))
        for doc_id, (n_bytes, spans, retained) in zip(texts, removals)
    ]
    assert_same_rows(queries.repeated_bytes(spark, folder), expected)


def test_token_round_trip(spark, folder):
    reference_encoding = make_tiktoken_encoding(bpe.Vocabulary.load(queries.RANK_FILE))
    expected = []
    for doc_id, text in column(folder, "documents", "text").items():
        ids = reference_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text.encode())))
    assert_same_rows(queries.token_round_trip(spark, folder), expected)


def held_out(rows, n_folds: int, held_out_fold: int) -> list:
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row[0]) % n_folds == held_out_fold)
        for row in rows
    )
    return [row for row in rows if row.held_out]


def test_language_accuracy_on_held_out_documents(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    rows = held_out(queries.languages(spark, folder).collect(), 3, 1)
    true_labels = column(folder, "documents", "lang")
    assert sum(row.lang_pred == true_labels[row.doc_id] for row in rows) > 0.99 * len(
        rows
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    rows = held_out(queries.toxicity_scores(spark, folder).collect(), 4, 2)
    true_labels = column(folder, "labels", "toxic")
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows
    )
    tp = confusion_matrix[1, 1]
    fn = confusion_matrix[1, 0]
    fp = confusion_matrix[0, 1]
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95


def test_main_texts_match_sample_page_articles(spark, folder):
    expected = []
    for page_id, page in column(folder, "pages", "html").items():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page_id, text, len(text)))
    assert_same_rows(queries.main_texts(spark, folder).drop("url"), expected)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a corpus of 60 documents plus edge cases. The first 20 contain a fake toxic word."""
    texts = [random_text(doc_id, 150) + " zork" * (doc_id < 20) for doc_id in range(60)]
    texts += [texts[20].upper(), f"{texts[21]} again", None, "", random_text(64, 5000)]
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[30], (None, "no id", "en", "a", 5)]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(5, 60)]
    folder = tmp_path_factory.mktemp("corpus")
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path):
    docs = input_docs = queries.read_table(spark, planted, "documents")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == input_docs.schema
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append([row.doc_id for row in docs.sort("doc_id").collect()])

    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        ids_by_stage
    )
    assert non_toxic_ids == [None, *sorted([*range(20, 65), 30])]
    assert exact_dedup_ids == [None, *range(21, 62), 63, 64]
    assert near_dedup_ids == [None, *range(21, 61), 63, 64]
    assert set(mixed_ids) < set(near_dedup_ids) - {None, 63}
    assert max(map(mixed_ids.count, mixed_ids)) == 3 and encoded_ids == mixed_ids
    texts = dict(input_docs.select("doc_id", "text").collect())
    assert all(
        row.decoded_sha256 == sha256(texts[row.doc_id].encode())
        for row in docs.collect()
    )
    assert_same_rows(corpus_pipeline.run(spark, planted), docs)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("labels", "doc_id long, toxic int"),
    ):
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
