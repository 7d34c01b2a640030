"""Input schema and normalization helpers for document tables.

A document table has an integer ``doc_id`` and a ``text`` column. Other columns are ignored unless
an operator explicitly uses them, so they can't collide with its internal columns. Null text is
treated as empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as non-null ``text``, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias("text")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    If rows with the same id conflict, the one whose text sorts last is kept. Rows with a null id
    are dropped, since no result could reference them.
    """
    valid_df = documents.where(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return valid_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return valid_df.groupBy("doc_id").agg(max_row.alias("chosen")).select("chosen.*")


def to_binary_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, text``, deduplicated by id and with the text cast to UTF-8 bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return deduplicate_by_id(documents.select(doc_id(), text))
