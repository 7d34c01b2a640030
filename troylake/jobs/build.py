"""Build and validate the fifteen models from the landed snapshots."""

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.jobs import mart_tables
from troylake.jobs.incremental import MartSet
from troylake.jobs.ingest import get_snapshot_table
from troylake.operators.checks import stack_models, validate
from troylake.operators.joins import union_all
from troylake.plans import staging
from troylake.plans.quality import MART_CHECKS, STAGING_CHECKS
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import FEED_KINDS, TABLE_SCHEMAS, FeedKind
from troylake.sources.feeds import Feeds
from troylake.storage.tables import KeyedTable
from troylake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

ALL_CHECKS = STAGING_CHECKS | MART_CHECKS


def register_sources(warehouse: Warehouse, feeds: Feeds) -> None:
    """Register the models' input tables in the landing namespace.

    Snapshots that the warehouse has refreshed take precedence. All other tables are read in place
    from the feed directory. Raises ``MissingTableError`` if an input is missing.
    """
    landing = warehouse.landing
    snapshots = {
        kind.table: get_snapshot_table(landing.folder, feeds, kind)
        for kind in FEED_KINDS
    }
    for name in staging.INPUT_TABLES:
        if name in snapshots and snapshots[name].exists():
            landing.publish(name, snapshots[name])
        else:
            landing.register(name, feeds.location(name), TABLE_SCHEMAS[name])


def publish_staging(warehouse: Warehouse) -> None:
    """Create the staging views over the landing namespace."""
    for name, model in staging.MODELS.items():
        view_definition = model.view(warehouse.landing.qualified)
        comments = {
            column: staging.COLUMN_DESCRIPTIONS[column] for column in model.columns
        }
        warehouse.models.publish_view(
            name, view_definition, staging.MODEL_DESCRIPTIONS[name], comments
        )


def get_published_marts(warehouse: Warehouse, feeds: Feeds) -> MartSet:
    """Return the five marts that the dashboard reads."""
    return MartSet(warehouse.models, feeds.catalog, feeds.read("supply_plans"))


def build_marts(warehouse: Warehouse, feeds: Feeds) -> None:
    """Rebuild the five mart tables from one scan of each landed table."""
    get_published_marts(warehouse, feeds).build(_get_snapshot_tables(warehouse, feeds))


def build_models(warehouse: Warehouse, feeds: Feeds) -> None:
    """Publish the ten staging views and rebuild the five marts. Any failure is raised."""
    register_sources(warehouse, feeds)
    run_concurrently(
        warehouse.spark,
        partial(publish_staging, warehouse),
        partial(build_marts, warehouse, feeds),
    )
    logger.info("Rebuilt the models of %s", warehouse.models.name)


def catch_up(warehouse: Warehouse, feeds: Feeds) -> None:
    """Update the published models to match a full rebuild, recomputing only affected instruments."""
    register_models(warehouse, feeds)
    get_published_marts(warehouse, feeds).catch_up(
        _get_snapshot_tables(warehouse, feeds)
    )


def register_models(warehouse: Warehouse, feeds: Feeds) -> None:
    """Register the latest build in the Spark catalog, even if another session produced it."""
    register_sources(warehouse, feeds)
    if not all(map(warehouse.models.has, staging.MODELS)):
        publish_staging(warehouse)
    for mart in mart_tables.MARTS:
        if mart.files(warehouse.models).exists():
            mart.publish(warehouse.models)


def model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``model, layer, materialized, row_count`` for each model, read from the catalog."""
    model_types = dict.fromkeys(staging.MODELS, ("staging", "view"))
    model_types |= {mart.name: ("mart", "table") for mart in mart_tables.MARTS}
    return union_all(
        warehouse.models.table(model).agg(
            F.lit(model).alias("model"),
            F.lit(layer).alias("layer"),
            F.lit(materialized).alias("materialized"),
            F.count("*").alias("row_count"),
        )
        for model, (layer, materialized) in model_types.items()
    )


def model_catalog(warehouse: Warehouse) -> DataFrame:
    """Write and return a data dictionary with one row per column of the published models.

    Each row has the column's type and description, the model's inventory fields, the names of the
    column's ``checks`` and the ``source_tables`` that the model is built from.
    """
    inputs_by_model = {name: model.inputs for name, model in staging.MODELS.items()}
    inputs_by_model |= {mart.name: mart.inputs for mart in mart_tables.MARTS}
    column_metadata = [
        {
            "model": model,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "description": field.metadata["comment"],
            "checks": sorted(
                c.name for c in ALL_CHECKS[model] if c.column == field.name
            ),
            "source_tables": sorted(source_tables),
        }
        for model, source_tables in inputs_by_model.items()
        for field in warehouse.models.table(model).schema
    ]
    metadata_df = warehouse.spark.createDataFrame(pa.Table.from_pylist(column_metadata))
    inventory_df = model_inventory(warehouse)
    column_order = [
        *metadata_df.columns[:2],
        *inventory_df.columns[1:],
        *metadata_df.columns[2:],
    ]
    return warehouse.models.store(
        "model_catalog", metadata_df.join(inventory_df, "model").select(column_order)
    )


def mart_profile(warehouse: Warehouse) -> DataFrame:
    """Return ``model, column_name, row_count, null_rows`` for each column of the stored marts.

    Most driver columns can be null without failing a check, so use this to spot rising null rates.
    """

    def count_nulls(mart: mart_tables.Mart) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(mart.name).alias("model"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_rows"),
            )
            for name in mart.columns
        ]
        counts_df = warehouse.models.table(mart.name).agg(
            F.array(*column_stats).alias("columns")
        )
        return counts_df.select(F.inline("columns"))

    return union_all(map(count_nulls, mart_tables.MARTS))


def validate_marts(warehouse: Warehouse) -> DataFrame:
    """Return the result of each data quality check on the stored marts."""
    tables = {mart: warehouse.models.table(mart) for mart in MART_CHECKS}
    return validate(stack_models(tables), MART_CHECKS)


def validate_models(warehouse: Warehouse) -> DataFrame:
    """Run all data quality checks on the published models and write them to ``quality_report``.

    Rows that fail a check are not removed.
    """
    return _store_quality_report(warehouse, _validate_staging(warehouse))


def build_and_validate(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Build and validate all models, running the staging checks concurrently with the mart build."""
    with Scratch(warehouse.spark) as scratch:

        def publish_and_validate_staging() -> DataFrame:
            register_sources(warehouse, feeds)
            publish_staging(warehouse)
            return scratch.materialize(_validate_staging(warehouse))

        build_marts_task = partial(build_marts, warehouse, feeds)
        return _store_quality_report(
            warehouse,
            run_concurrently(
                warehouse.spark, publish_and_validate_staging, build_marts_task
            )[0],
        )


def _validate_staging(warehouse: Warehouse) -> DataFrame:
    return validate(
        staging.stack_staging_models(warehouse.landing.table), STAGING_CHECKS
    )


def _store_quality_report(
    warehouse: Warehouse, staging_report_df: DataFrame
) -> DataFrame:
    return warehouse.models.store(
        "quality_report", staging_report_df.union(validate_marts(warehouse))
    )


def _get_snapshot_tables(
    warehouse: Warehouse, feeds: Feeds
) -> dict[FeedKind, KeyedTable]:
    """Return the snapshot table for each feed kind.

    Raises ``MissingTableError`` if a table is in neither the warehouse nor the feed directory.
    """
    tables = {
        kind: get_snapshot_table(warehouse.landing.folder, feeds, kind)
        for kind in FEED_KINDS
    }
    for kind, table in tables.items():
        if not table.exists():
            feeds.location(kind.table)
    return tables
