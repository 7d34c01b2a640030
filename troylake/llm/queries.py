"""Predefined queries, each applying one operator to a full table in a corpus folder."""

import hashlib
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.llm import bpe
from troylake.llm.arrays import unpack_lists
from troylake.llm.exact_dedup import find_exact_duplicates, normalize_texts
from troylake.llm.html_extraction import BlockLabeller
from troylake.llm.language_id import LanguageModel
from troylake.llm.mixing import cyclic_weights, mix_sources
from troylake.llm.near_dedup import cluster_near_duplicates
from troylake.llm.substring_dedup import remove_later_repeats
from troylake.llm.suffix_array_dedup import remove_repeats
from troylake.llm.toxicity import ToxicityModel
from troylake.llm.vector_search import quantize, top_inner_products

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, written for clarity, or ``None`` if not expressible."""
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document in a mix with source weights 1, 2, 3, 1, ..."""
    usage = mix_sources(read_table(spark, folder, "documents"), cyclic_weights).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(RANK_FILE)
    encoded = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("ids").alias("ids_sha256"),
        F.sha2(bpe.decode_tokens_with_arrow(F.col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats for removing all occurrences of repeats of at least 400 bytes."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats for removing later occurrences of repeats of at least 20 words."""
    return remove_later_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions = LanguageModel.fit(documents.where(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(4) == 2
    model = ToxicityModel.fit(
        documents, read_table(spark, folder, "labels").where(~is_held_out)
    )
    prediction = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    documents = read_table(spark, folder, "documents")
    digests = normalize_texts(documents).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256")
    )
    groups = find_exact_duplicates(documents).join(digests, "doc_id")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = read_table(spark, folder, "pages")
    extracted = BlockLabeller.fit(pages).extract(pages)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _total_span_length(spans_col: str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 hex digest of each token id list, serialized as little-endian uint32."""
    ids, offsets = unpack_lists(lists)
    packed = ids.to_numpy().astype("<u4")
    digests = [
        hashlib.sha256(packed[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return pa.array([digest.hexdigest() for digest in digests], pa.string())
