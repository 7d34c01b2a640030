"""Streaming jobs that consume incoming quotes."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from troylake.functions.units import per_tonne
from troylake.jobs.closes import DailyCloseTable
from troylake.operators.joins import lookup_join, union_all
from troylake.operators.series import drop_nulls
from troylake.plans import monthly
from troylake.plans.catalog import instruments, prefilter_sources
from troylake.plans.serving import get_last_two_quotes, with_price_kpis
from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import (
    DATE,
    DOUBLE,
    LONG,
    QUOTES,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    build_schema,
)
from troylake.storage.batches import BatchPartitionedTable
from troylake.storage.tables import KeyedTable
from troylake.streaming.job import StreamJob, merge_idempotently, make_sum_combiner


class QuoteLandingJob(StreamJob):
    """Appends valid quotes to ``accepted`` and the rest to ``quarantine`` with a ``reject_reason``.

    Both tables are partitioned by batch ID, so a replayed batch overwrites only its own partition.
    """

    _SCHEMA = StructType(
        [*TABLE_SCHEMAS[QUOTES.table], *build_schema(reject_reason=TEXT, batch_id=LONG)]
    )

    def __init__(self, folder: Location, catalog_df: DataFrame):
        super().__init__(folder)
        self.roles = catalog_df.select("source_id", "feed_role")
        self.accepted = BatchPartitionedTable(
            folder / "accepted", self._SCHEMA, "batch_id"
        )
        self.quarantine = BatchPartitionedTable(
            folder / "quarantine", self._SCHEMA, "batch_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        role = F.col("feed_role")
        reject_reason = (
            F.when(role.isNull(), "unknown_source")
            .when(F.col("quote_date").isNull(), "null_date")
            .when((role == "price") & (F.col("close_price") < 0), "negative_price")
        )
        validated_df = lookup_join(batch_df, self.roles, ["source_id"], "left")
        validated_df = validated_df.withColumn("reject_reason", reject_reason)
        is_valid = F.col("reject_reason").isNull()
        run_concurrently(
            self.spark,
            lambda: self.accepted.put(batch_id, validated_df.where(is_valid)),
            lambda: self.quarantine.put(batch_id, validated_df.where(~is_valid)),
        )

    def read(self) -> DataFrame:
        return union_all([self.accepted.read(), self.quarantine.read()]).drop(
            "batch_id"
        )


class DailyClosesJob(StreamJob):
    """Upserts the latest close per source and day. Older versions never overwrite newer ones."""

    def __init__(self, folder: Location, buckets: int | None = None):
        super().__init__(folder)
        self.closes = DailyCloseTable(folder / "daily_closes", buckets)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.closes.merge(batch_df)

    def read(self) -> DataFrame:
        return self.closes.read()


class MonthlyPricesJob(StreamJob):
    """Maintains the average monthly price for each instrument.

    Each batch is aggregated to monthly totals per instrument and added to the stored totals. The
    table is bucketed by source within each year, so a batch rewrites only the buckets for the years
    and sources it contains.
    """

    _SCHEMA = build_schema(
        source_id=TEXT, month=DATE, total=DOUBLE, row_count=LONG, batch_id=LONG
    )

    def __init__(
        self, folder: Location, catalog_df: DataFrame, buckets: int | None = None
    ):
        super().__init__(folder)
        self.instruments = instruments(catalog_df)
        self.months = KeyedTable(
            folder / "monthly_prices",
            self._SCHEMA,
            "source_id",
            buckets,
            ranges=F.year("month"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = prefilter_sources(
            drop_nulls(batch_df, QUOTES.date), self.instruments
        )
        totals_df = monthly.totals(quotes_df, QUOTES).join(
            self.instruments, "source_id", "left_semi"
        )
        with Scratch(self.spark) as scratch:
            updates_df = scratch.materialize(totals_df)
            sum_totals = make_sum_combiner("total", "row_count")
            merge_idempotently(
                self.months, updates_df, ["source_id", "month"], batch_id, sum_totals
            )

    def read(self) -> DataFrame:
        avg_price = F.col("total") / F.col("row_count")
        return self.months.read().select(
            "source_id",
            "month",
            F.col("row_count").alias("quote_count"),
            avg_price.alias("avg_gold_price_usd"),
            per_tonne(avg_price).alias("avg_gold_price_usd_ton"),
        )


class PriceTilesJob(StreamJob):
    """Maintains each instrument's latest price and change, by event time rather than arrival order.

    Each tile stores its two most recent quotes, which is the only state that later batches need.
    """

    _SCHEMA = build_schema(
        source_id=TEXT,
        price_date=DATE,
        latest_price=DOUBLE,
        previous_price=DOUBLE,
        price_change_pct=DOUBLE,
        last_two=ArrayType(
            build_schema(quote_date=DATE, ingested_at=TIME, close_price=DOUBLE)
        ),
        batch_id=LONG,
    )

    def __init__(
        self, folder: Location, catalog_df: DataFrame, buckets: int | None = None
    ):
        super().__init__(folder)
        self.instruments = instruments(catalog_df)
        self.tiles = KeyedTable(
            folder / "price_tiles", self._SCHEMA, "source_id", buckets
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def combine_latest_quotes(grouped: GroupedData) -> DataFrame:
            sorted_quotes = F.sort_array(
                F.flatten(F.collect_list("last_two")), asc=False
            )
            return with_price_kpis(
                grouped.agg(F.slice(sorted_quotes, 1, 2).alias("last_two"))
            )

        updates_df = (
            get_last_two_quotes(batch_df)
            .join(self.instruments, "source_id")
            .drop("market_id")
        )
        with Scratch(self.spark) as scratch:
            tiles_df = scratch.materialize(with_price_kpis(updates_df))
            merge_idempotently(
                self.tiles, tiles_df, ["source_id"], batch_id, combine_latest_quotes
            )

    def read(self) -> DataFrame:
        return self.tiles.read().drop("last_two", "batch_id")
