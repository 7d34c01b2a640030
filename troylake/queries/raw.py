"""Queries that load spreadsheets and provider data as raw strings and cast them to typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from troylake.jobs import raw_load
from troylake.plans import sheets
from troylake.plans.quotes import compute_monthly_means_without_nan
from troylake.plans.staging import build_staging_model
from troylake.runtime.scratch import Scratch
from troylake.schemas import QUOTES, SERIES, FeedKind
from troylake.sources.feeds import Feeds
from troylake.sources.providers import RecordedProvider
from troylake.sources.text import QUOTE_TEXT_COLUMNS, QUOTE_TYPES, conform_types
from troylake.sources.workbooks import scan_workbooks, sheet_grids, skipped_files
from troylake.storage.warehouse import Warehouse


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one sheet from each workbook as a grid of strings.

    Skipped files and the reason for each are registered as the temp view ``skipped_workbooks``.
    """
    scan_results = scan_workbooks(Feeds(spark, data_dir).read("workbooks"))
    skipped_files(scan_results).createOrReplaceTempView("skipped_workbooks")
    return sheet_grids(scan_results)


def skipped_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks whose sheet can't be read, with the file path and reason."""
    workbooks = Feeds(spark, data_dir).read("workbooks")
    return skipped_files(
        scan_workbooks(workbooks, ["target_table", "file_path"], with_rows=False)
    )


def _load_sheet_amounts(workbooks: DataFrame) -> DataFrame:
    return sheets.unpivot(sheet_grids(scan_workbooks(workbooks, sheets.SHEET_LABELS)))


def sheet_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the numeric cells of all workbooks into one long-format table by item and period."""
    return _load_sheet_amounts(Feeds(spark, data_dir).read("workbooks"))


def supply_demand_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported supply minus reported demand per market and year, with the supply estimate."""
    read_table = Feeds(spark, data_dir).read
    amounts = _load_sheet_amounts(
        read_table("workbooks").where(F.col("topic").isin(*sheets.BALANCE_TOPICS))
    )
    return sheets.supply_demand_balance(
        amounts, build_staging_model("stage_supply_estimate", read_table)
    )


def _land_as_text(spark: SparkSession, data_dir: str, kind: FeedKind) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    raw_layer = Warehouse.scratch(spark).raw
    with Scratch(spark) as scratch:
        raw_load.load_replies(
            raw_layer, scratch, feeds.catalog, RecordedProvider(feeds), kind
        )
    return raw_load.RawTable(raw_layer, kind.name).read()


def raw_positional_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full series responses into the raw layer as string columns named by position."""
    return _land_as_text(spark, data_dir, SERIES)


def raw_quote_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load index, yield and oil quote histories into the raw layer as strings."""
    raw_quotes = _land_as_text(spark, data_dir, QUOTES)
    return raw_quotes.select("source_id", "row_no", *QUOTE_TEXT_COLUMNS.values())


def workbook_and_quote_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sheets and selected drivers' quotes as strings, and report on each input."""
    feeds = Feeds(spark, data_dir)
    return raw_load.load_workbooks_and_quotes(
        Warehouse.scratch(spark),
        feeds.read("workbooks"),
        feeds.catalog,
        RecordedProvider(feeds),
    ).drop("reason")


def series_and_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load series responses and the sheets they don't cover as strings, and report on each input."""
    feeds = Feeds(spark, data_dir)
    return raw_load.load_series_and_workbooks(
        Warehouse.scratch(spark),
        feeds.read("workbooks"),
        feeds.catalog,
        RecordedProvider(feeds),
    ).drop("reason")


def typed_projection(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cast the raw string quotes to their target types.

    Malformed rows are written to a quarantine table, exposed as the temp view ``quarantined_quotes``.
    If ``strict``, they fail the job instead.
    """
    valid_df, malformed_df = conform_types(
        Feeds(spark, data_dir).read("text_quotes"), QUOTE_TYPES, strict
    )
    quarantined_df = Warehouse.scratch(spark).raw.store(
        "quarantined_quotes", malformed_df
    )
    quarantined_df.createOrReplaceTempView("quarantined_quotes")
    return valid_df


def malformed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quotes that fail type casting, unmodified, with their invalid columns."""
    return conform_types(
        Feeds(spark, data_dir).read("text_quotes"), QUOTE_TYPES
    ).rejected


def drop_nan_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean closes from the raw string quotes, excluding NaN values."""
    typed_quotes = conform_types(
        Feeds(spark, data_dir).read("text_quotes"), QUOTE_TYPES
    ).accepted
    return compute_monthly_means_without_nan(typed_quotes)
