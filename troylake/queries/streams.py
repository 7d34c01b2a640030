"""Queries that backfill each streaming job from the landed tables in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from troylake.jobs.incremental import MartSet
from troylake.jobs.mart_tables import VALUATION_INDEX
from troylake.runtime.scratch import Scratch
from troylake.schemas import QUOTES, SERIES, FeedKind
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse
from troylake.streaming.ingestion import ProviderHealthJob, SnapshotIngestJob
from troylake.streaming.job import read_backfill_stream
from troylake.streaming.quotes import (
    DailyClosesJob,
    MonthlyPricesJob,
    PriceTilesJob,
    QuoteLandingJob,
)
from troylake.streaming.valuation import LiveValuationJob


def _read_value_stream(feeds: Feeds, kind: FeedKind, *also: str) -> DataFrame:
    return read_backfill_stream(
        feeds, kind.table, ["source_id", kind.date, kind.value, *also]
    )


def stream_quote_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streamed quote, either accepted or quarantined with a reject reason."""
    feeds = Feeds(spark, data_dir)
    job = QuoteLandingJob(Scratch(spark).folder, feeds.catalog)
    return job.catch_up(read_backfill_stream(feeds, QUOTES.table)).select(
        "source_id",
        "quote_date",
        "close_price",
        "volume",
        "ingested_at",
        "reject_reason",
    )


def stream_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of provider responses and return the series snapshots."""
    feeds = Feeds(spark, data_dir)
    job = SnapshotIngestJob(
        Scratch(spark).folder, feeds.catalog, feeds.observations, SERIES
    )
    return job.catch_up(read_backfill_stream(feeds, SERIES.reply_table))


def stream_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current daily closes from a stream with duplicate, corrected and late quotes."""
    feeds = Feeds(spark, data_dir)
    job = DailyClosesJob(Scratch(spark).folder)
    return job.catch_up(_read_value_stream(feeds, QUOTES, "ingested_at"))


def stream_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's monthly mean price from a stream of quotes."""
    feeds = Feeds(spark, data_dir)
    job = MonthlyPricesJob(Scratch(spark).folder, feeds.catalog)
    return job.catch_up(_read_value_stream(feeds, QUOTES))


def stream_price_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's price KPI tile from a stream of quotes."""
    feeds = Feeds(spark, data_dir)
    job = PriceTilesJob(Scratch(spark).folder, feeds.catalog)
    return job.catch_up(_read_value_stream(feeds, QUOTES, "ingested_at"))


def stream_valuation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the valuation mart from the quote and observation streams and return it."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    marts = MartSet(warehouse.models, feeds.catalog, kept=[VALUATION_INDEX])
    streams = (
        _read_value_stream(feeds, kind, "ingested_at") for kind in (QUOTES, SERIES)
    )
    return LiveValuationJob(warehouse.root, marts).catch_up(*streams)


def stream_ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs, failures and alerts per provider and day from a stream of audit rows."""
    feeds = Feeds(spark, data_dir)
    job = ProviderHealthJob(Scratch(spark).folder, feeds.catalog)
    return job.catch_up(read_backfill_stream(feeds, "ingestion_log"))
