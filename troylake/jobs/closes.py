"""A table of current daily closes, maintained by upserts rather than overwrites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.operators.joins import lookup_join
from troylake.plans.quotes import diff_daily_closes, daily_closes, get_valid_closes
from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch, materialize
from troylake.schemas import DATE, DOUBLE, QUOTES, TEXT, TIME, build_schema
from troylake.sources.replies import (
    build_fetch_outcomes,
    get_latest_successful_fetches,
    build_snapshot_rows,
    get_successful_fetches,
)
from troylake.storage.tables import KeyedTable

_SCHEMA = build_schema(
    source_id=TEXT,
    quote_date=DATE,
    close_price=DOUBLE,
    ingested_at=TIME,
    starting_close=DOUBLE,
)


class DailyCloseTable:
    """Stores one closing price per source and date.

    The table is partitioned by year and bucketed by source, so today's quotes don't rewrite earlier
    years and backfilling one source doesn't rewrite other buckets. Merges keep the latest version of
    each row, so they are idempotent and order-independent. Rows are never deleted.
    """

    def __init__(self, location: Location, buckets: int | None = None):
        year_col = F.year("quote_date")
        self._table = KeyedTable(
            location, _SCHEMA, "source_id", buckets, ranges=year_col
        )

    def start_from(self, quotes_df: DataFrame) -> None:
        """Seed the table with the current closes in ``quotes_df``, unless it already exists."""
        if not self._table.exists():
            closes_df = daily_closes(quotes_df)
            self._table.overwrite(
                closes_df.withColumn("starting_close", F.col("close_price"))
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("starting_close")

    def read_with_changes(self) -> DataFrame:
        """Return the closes, marked ``inserted``, ``updated`` or ``unchanged`` since ``start_from``.

        A newer ingestion timestamp alone does not count as a change.
        """
        change_kind = (
            F.when(F.col("starting_close").isNull(), "inserted")
            .when(F.col("starting_close") != F.col("close_price"), "updated")
            .otherwise("unchanged")
        )
        return (
            self._table.read()
            .withColumn("change_kind", change_kind)
            .drop("starting_close")
        )

    def merge(self, quotes_df: DataFrame) -> None:
        """Upsert closes, keeping the latest version for each source and date."""
        updates_df = get_valid_closes(quotes_df).withColumn(
            "starting_close", F.lit(None).cast("double")
        )
        self._table.merge(updates_df, _get_latest_per_day)

    def merge_replies(self, replies_df: DataFrame, catalog_df: DataFrame) -> None:
        """Upsert the price bars from every successful fetch, not just the latest per source."""
        with Scratch(replies_df.sparkSession) as scratch:
            successful_fetches_df = scratch.materialize(
                get_successful_fetches(
                    build_fetch_outcomes(replies_df, catalog_df, QUOTES)
                )
            )
            self.merge(build_snapshot_rows(replies_df, successful_fetches_df, QUOTES))


def _get_latest_per_day(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("source_id", "quote_date")
        .agg(
            F.max(F.struct("ingested_at", "close_price")).alias("newest"),
            F.max("starting_close").alias("starting_close"),
        )
        .select("source_id", "quote_date", "newest.*", "starting_close")
    )


def pending_revisions(
    catalog_df: DataFrame, quotes_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Dry-run a refresh: return the closes that ``replies_df`` would insert, delete or update."""
    latest_fetches_df = materialize(
        get_latest_successful_fetches(
            build_fetch_outcomes(replies_df, catalog_df, QUOTES)
        )
    )
    existing_quotes_df = lookup_join(
        quotes_df, latest_fetches_df.select("source_id"), ["source_id"], "left_semi"
    )
    return diff_daily_closes(
        existing_quotes_df, build_snapshot_rows(replies_df, latest_fetches_df, QUOTES)
    )
