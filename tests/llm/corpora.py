"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    anchor block bucket count crowded digest draw epoch first hash identity ids kept last length
    name node offset position prefix score segment shard size slot spans start toxic value weight
    words cell distance group norm vector chosen
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that operators must ignore."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0.

    Two copies of the first row are appended: an exact duplicate and one with a null ID.
    """
    rows = list(enumerate(texts))
    edge_case_rows = [row for _, text in rows[:1] for row in ((0, text), (None, text))]
    return table(spark, rows + edge_case_rows, "doc_id long, text string")


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def make_repetitive_texts(
    seed: int,
    fragments: Sequence[str],
    n_texts: int,
    max_fragments: int,
    separator: str = "",
) -> list[str]:
    """Generate texts of up to ``max_fragments`` fragments, with nested and overlapping repeats."""
    rng = random.Random(seed)
    return [
        separator.join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(n_texts)
    ]


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by ``doc_id``, asserting that IDs are sequential from 0."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
