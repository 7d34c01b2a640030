"""Ingest, model, validate and serve precious-metal prices and their economic drivers on Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from troylake.dashboard import Dashboard
from troylake.jobs import build, raw_load, refresh
from troylake.jobs.lake_load import LakeLoader
from troylake.jobs.recovery import recover_stale_sources
from troylake.operators.checks import ChecksFailedError
from troylake.queries.registry import QUERIES
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import build_session
from troylake.schemas import (
    FEED_KINDS,
    QUOTES,
    SERIES,
    SUCCESS,
    TABLE_SCHEMAS,
    MissingTableError,
)
from troylake.sources.clients import JsonClient, public_clients
from troylake.sources.feeds import Feeds
from troylake.sources.providers import LiveProvider, Provider, RecordedProvider
from troylake.sources.replies import RetryPolicy
from troylake.sources.starter import write_starter_feeds
from troylake.sources.workbooks import read_workbook_folder
from troylake.storage.lease import LeaseHeldError, exclusive_run
from troylake.storage.warehouse import Warehouse
from troylake.streaming.ingestion import ProviderHealthJob, SnapshotIngestJob
from troylake.streaming.job import StreamJob, read_stream
from troylake.streaming.quotes import (
    DailyClosesJob,
    MonthlyPricesJob,
    PriceTilesJob,
    QuoteLandingJob,
)
from troylake.streaming.valuation import LiveValuationJob

_MAX_DISPLAY_ROWS = 50
_PANELS = [name for name in vars(Dashboard) if not name.startswith("_")]
_RAW_LOADERS = {
    QUOTES.name: raw_load.load_workbooks_and_quotes,
    SERIES.name: raw_load.load_series_and_workbooks,
}
# Streaming job name -> (factory taking the job directory and the feeds, input table names).
_STREAMS = {
    "quote_landing": (
        lambda job_dir, feeds: QuoteLandingJob(job_dir, feeds.catalog),
        [QUOTES.table],
    ),
    "daily_closes": (lambda job_dir, feeds: DailyClosesJob(job_dir), [QUOTES.table]),
    "monthly_prices": (
        lambda job_dir, feeds: MonthlyPricesJob(job_dir, feeds.catalog),
        [QUOTES.table],
    ),
    "price_tiles": (
        lambda job_dir, feeds: PriceTilesJob(job_dir, feeds.catalog),
        [QUOTES.table],
    ),
    "provider_health": (
        lambda job_dir, feeds: ProviderHealthJob(job_dir, feeds.catalog),
        ["ingestion_log"],
    ),
    "series_ingest": (
        lambda job_dir, feeds: SnapshotIngestJob(
            job_dir, feeds.catalog, feeds.observations, SERIES
        ),
        [SERIES.reply_table],
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("troylake").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (
        ChecksFailedError,
        MissingTableError,
        ModuleNotFoundError,
        OSError,
        LeaseHeldError,
    ) as error:
        print(f"troylake: {error}", file=sys.stderr)
        return 1


def _cmd_init(options: argparse.Namespace) -> None:
    """Create a feed directory with the public data sources for gold."""
    write_starter_feeds(build_session(), options.feeds)


def _cmd_refresh(options: argparse.Namespace) -> None:
    """Fetch all sources, rebuild all models and run the data quality checks."""
    provider = _build_provider(options)
    retry_policy = _build_retry_policy(options)
    report_df = refresh.full_refresh(
        *_open_warehouse_and_feeds(options), provider, options.strict, retry_policy
    )
    _write_or_show(report_df.orderBy("passed", "model", "column_name"), options)


def _cmd_daily(options: argparse.Namespace) -> int:
    """Run the unfinished tasks of a daily refresh."""
    tasks = options.task or refresh.TASKS
    provider = _build_provider(options)
    retry_policy = _build_retry_policy(options)
    daily_run = refresh.DailyRun(
        *_open_warehouse_and_feeds(options),
        options.run_id,
        provider,
        options.retry_seconds,
        retries=retry_policy,
    )
    statuses = daily_run.run(tasks)
    for task in refresh.TASKS:
        print(f"{task}: {statuses.get(task, 'not run')}")
    return int(any(statuses.get(task) != SUCCESS for task in tasks))


def _build(options: argparse.Namespace) -> None:
    """Rebuild all models from the landing tables, without fetching."""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    with exclusive_run(warehouse.root):
        build.build_models(warehouse, feeds)
    _write_or_show(build.model_inventory(warehouse), options)


def _cmd_catch_up(options: argparse.Namespace) -> None:
    """Update the published marts incrementally, rebuilding only the affected instruments."""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    with exclusive_run(warehouse.root):
        build.catch_up(warehouse, feeds)
    _write_or_show(warehouse.models.table("valuation_index"), options)


def _cmd_recover(options: argparse.Namespace) -> None:
    """Fetch only the stale sources."""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    with exclusive_run(warehouse.root):
        report_df = recover_stale_sources(
            warehouse, feeds, _build_provider(options), _build_retry_policy(options)
        )
    _write_or_show(report_df, options)


def _cmd_describe(options: argparse.Namespace) -> None:
    """List every column of the published models with its description, checks and sources."""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    with exclusive_run(warehouse.root):
        build.register_models(warehouse, feeds)
        model_catalog_df = build.model_catalog(warehouse)
    _write_or_show(model_catalog_df, options)


def _cmd_load_lake(options: argparse.Namespace) -> None:
    """Fetch sources into a data lake directory and load the warehouse tables from it."""
    loader = LakeLoader(*_open_warehouse_and_feeds(options), options.lake)
    with exclusive_run(loader.warehouse.root):
        loader.refresh(_build_provider(options), _build_retry_policy(options))
    _write_or_show(loader.holdings(), options)


def _cmd_load_raw(options: argparse.Namespace) -> None:
    """Load the workbooks, and either quotes or series, into raw tables as strings."""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    if options.workbooks:
        workbooks_df = read_workbook_folder(
            feeds.spark, options.workbooks, options.sheet or 0
        )
    else:
        workbooks_df = feeds.read("workbooks")
    with exclusive_run(warehouse.root):
        report_df = _RAW_LOADERS[options.kind](
            warehouse, workbooks_df, feeds.catalog, _build_provider(options)
        )
    _write_or_show(report_df, options)


def _cmd_load_workbooks(options: argparse.Namespace) -> None:
    """Load the sheets listed in a manifest and report any missing files."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse, options.name)
    manifest_df = spark.read.schema(TABLE_SCHEMAS["workbooks"]).json(
        options.manifest, mode="FAILFAST"
    )
    with exclusive_run(warehouse.root):
        report_df = raw_load.load_listed_workbooks(
            warehouse, options.workbooks, manifest_df
        )
    _write_or_show(report_df, options)


def _cmd_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as new files arrive."""
    warehouse, feeds = _open_warehouse_and_feeds(options)
    job_dir = warehouse.root / "streams" / options.job

    def run_job(job: StreamJob, tables: Sequence[str]) -> None:
        streams = [
            read_stream(feeds.spark, f"{options.arrivals}/{name}", name)
            for name in tables
        ]
        job.start(*streams, every=options.every).awaitTermination()
        _write_or_show(job.read(), options)

    if options.job == "valuation":
        # This job writes the published marts, so hold the lease to lock out other writers.
        with exclusive_run(warehouse.root):
            job = LiveValuationJob(job_dir, build.get_published_marts(warehouse, feeds))
            run_job(job, [QUOTES.table, SERIES.table])
    else:
        make_job, tables = _STREAMS[options.job]
        run_job(make_job(job_dir, feeds), tables)


def _cmd_dashboard(options: argparse.Namespace) -> None:
    """Show one dashboard panel from the stored models."""
    with Scratch(build_session()) as scratch:
        panel = getattr(
            Dashboard(*_open_warehouse_and_feeds(options), options.instrument, scratch),
            options.panel,
        )
        panel_kwargs = {
            name: getattr(options, name) for name in inspect.signature(panel).parameters
        }
        _write_or_show(panel(**panel_kwargs), options)


def _cmd_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a feed directory."""
    _write_or_show(QUERIES[options.query](build_session(), options.feeds), options)


def _cmd_list(options: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse_and_feeds(options: argparse.Namespace) -> tuple[Warehouse, Feeds]:
    spark = build_session()
    return Warehouse(spark, options.warehouse, options.name), Feeds(
        spark, options.feeds
    )


def _build_provider(options: argparse.Namespace) -> Provider:
    if options.url:
        return LiveProvider({kind.name: JsonClient(options.url) for kind in FEED_KINDS})
    if options.live:
        return LiveProvider(public_clients())
    return RecordedProvider(Feeds(build_session(), options.feeds))


def _build_retry_policy(options: argparse.Namespace) -> RetryPolicy:
    return RetryPolicy(options.max_attempts, options.base_delay)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    feed_args, warehouse_args, provider_args, retry_args, output_args = parent_parsers
    feed_args.add_argument("--feeds", required=True, help="folder of the input tables")
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder that the jobs write to"
    )
    warehouse_args.add_argument(
        "--name", default="troylake", help="prefix of the catalog namespaces"
    )
    provider_group = provider_args.add_mutually_exclusive_group()
    provider_group.add_argument(
        "--live", action="store_true", help="call DBnomics and Yahoo Finance"
    )
    provider_group.add_argument(
        "--url", help="read JSON from this URL, with {source_id} filled in"
    )
    retry_args.add_argument(
        "--max-attempts",
        type=int,
        default=RetryPolicy.max_attempts,
        help="calls per fetch",
    )
    retry_args.add_argument(
        "--base-delay",
        type=float,
        default=RetryPolicy.base_delay,
        help="seconds before a second call",
    )
    output_args.add_argument(
        "--output", help="write all rows to this new folder, instead of a preview"
    )

    parser = argparse.ArgumentParser(prog="troylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("init", _cmd_init, feed_args)
    add_argument = add_command(
        "refresh",
        _cmd_refresh,
        feed_args,
        warehouse_args,
        provider_args,
        retry_args,
        output_args,
    )
    add_argument("--strict", action="store_true", help="fail if a check does")
    add_argument = add_command(
        "daily", _cmd_daily, feed_args, warehouse_args, provider_args, retry_args
    )
    add_argument(
        "--run-id",
        default=datetime.now(UTC).date().isoformat(),
        help="default: today in UTC",
    )
    add_argument(
        "--task",
        action="append",
        choices=refresh.TASKS,
        help="run only this; repeatable",
    )
    add_argument("--retry-seconds", type=float, default=refresh.TASK_RETRY_SECONDS)
    add_command("build", _build, feed_args, warehouse_args, output_args)
    add_command("catch-up", _cmd_catch_up, feed_args, warehouse_args, output_args)
    add_command(
        "recover",
        _cmd_recover,
        feed_args,
        warehouse_args,
        provider_args,
        retry_args,
        output_args,
    )
    add_command("describe", _cmd_describe, feed_args, warehouse_args, output_args)
    add_argument = add_command(
        "load-lake",
        _cmd_load_lake,
        feed_args,
        warehouse_args,
        provider_args,
        retry_args,
        output_args,
    )
    add_argument(
        "--lake", required=True, help="folder or bucket for the snapshot files"
    )
    add_argument = add_command(
        "load-raw", _cmd_load_raw, feed_args, warehouse_args, provider_args, output_args
    )
    add_argument("kind", choices=_RAW_LOADERS)
    add_argument(
        "--workbooks", help="folder of xlsx files; default: the workbooks table"
    )
    add_argument("--sheet", help="tab to read from those files; default: the first")
    add_argument = add_command(
        "load-workbooks", _cmd_load_workbooks, warehouse_args, output_args
    )
    add_argument("--workbooks", required=True, help="folder of xlsx files")
    add_argument(
        "--manifest",
        required=True,
        help="JSON lines of target_table, file_path, sheet_name",
    )
    add_argument = add_command(
        "stream", _cmd_stream, feed_args, warehouse_args, output_args
    )
    add_argument("job", choices=["valuation", *_STREAMS])
    add_argument(
        "--arrivals",
        required=True,
        help="folder with a subfolder of new files per table",
    )
    add_argument("--every", help="keep running at an interval such as '1 minute'")
    add_argument = add_command(
        "dashboard", _cmd_dashboard, feed_args, warehouse_args, output_args
    )
    add_argument("panel", choices=_PANELS)
    add_argument("--instrument", help="source id; default: all instruments")
    add_argument(
        "--start",
        type=date.fromisoformat,
        help="first day, for daily_prices and overview",
    )
    add_argument(
        "--end", type=date.fromisoformat, help="last day, for daily_prices and overview"
    )
    add_argument = add_command("query", _cmd_query, feed_args, output_args)
    add_argument("query", choices=QUERIES, metavar="query")
    add_command("list", _cmd_list)
    return parser
