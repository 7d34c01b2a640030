"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. Every
stage except the last preserves its input columns, regardless of their names. Null text is treated
as an empty string, and empty input produces empty output.

    spark-submit corpus_pipeline.py <corpus directory> <new output directory>
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.llm import bpe
from troylake.llm.documents import deduplicate_by_id
from troylake.llm.exact_dedup import find_exact_duplicates
from troylake.llm.execution import Workspace, persist_result, repartition_to_cores
from troylake.llm.mixing import cyclic_weights, mix_sources
from troylake.llm.near_dedup import cluster_near_duplicates
from troylake.llm.queries import RANK_FILE, TOXICITY_THRESHOLD, read_table
from troylake.llm.toxicity import ToxicityModel
from troylake.runtime.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic by a model trained on the ``labels`` table.

    The labels reference the ``documents`` table in ``sf_dir``, so the model is trained on that
    table rather than on ``docs``.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return repartition_to_cores(docs).where(
        ToxicityModel.fit(*training_dfs).probability(spark) < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the largest ``doc_id`` for each text.

    Rows are also deduplicated by ID. Rows with a null ID pass through unchanged.
    """
    return _exclude_documents(docs, find_exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each cluster.

    Rows are also deduplicated by ID. Rows with a null ID pass through unchanged.
    """
    return _exclude_documents(docs, cluster_near_duplicates(docs).where(~F.col("kept")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each one zero to three times.

    Documents are never split, so a source meets its target to within half a document. Rows with no
    words or a null ID are never sampled.
    """
    copies_df = mix_sources(docs, cyclic_weights).whole_copies().alias("copies")
    join_condition = F.col("docs.doc_id") == F.col("copies.doc_id")
    return (
        deduplicate_by_id(docs)
        .alias("docs")
        .join(copies_df, join_condition)
        .select("docs.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    vocabulary = bpe.Vocabulary.load(RANK_FILE)
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "decoded_sha256": F.sha2(bpe.decode_tokens(F.col("ids"), vocabulary), 256),
        }
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Only the final result is retained. It is written to ``output``, which must not exist yet, or by
    default to the session's shared directory.
    """
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        tokens_df = final_stage(spark, docs, sf_dir)
        if output is None:
            return persist_result(tokens_df)
        tokens_df.write.parquet(output)
        return spark.read.parquet(output)


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    retained_df = deduplicate_by_id(docs).join(
        excluded_df.select("doc_id"), "doc_id", "left_anti"
    )
    return docs.where(F.col("doc_id").isNull()).unionByName(retained_df)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    options = parser.parse_args()
    run(build_session("corpus_pipeline"), options.corpus, options.output)
