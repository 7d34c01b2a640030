"""Incrementally update the published marts by rebuilding only the instruments a change affects.

Append-only updates would be incorrect: one late-arriving row changes up to twelve correlations, and
a new minimum or maximum rescales all of an instrument's scores. Instruments are independent of each
other, so each one can be rebuilt separately.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from troylake.functions.dates import timestamp_ntz_lit
from troylake.jobs.mart_tables import (
    MARKET_DRIVERS,
    MARTS,
    PANEL_MARTS,
    SUPPLY_VS_PRICE,
    Mart,
)
from troylake.operators.joins import lookup_join, union_all
from troylake.plans import marts, monthly, staging
from troylake.plans.catalog import instruments, select_sources
from troylake.runtime.files import Journal
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import run_concurrently
from troylake.schemas import (
    DATE,
    DOUBLE,
    FEED_KINDS,
    LONG,
    QUOTES,
    SERIES,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    FeedKind,
    build_schema,
)
from troylake.storage.tables import (
    KeyedTable,
    create_empty_df,
    read_table,
    replace_table,
)
from troylake.storage.warehouse import Namespace

MONTH_KEY = ("source_id", "month")
_TOTALS_SCHEMA = build_schema(
    source_id=TEXT,
    month=DATE,
    total=DOUBLE,
    row_count=LONG,
    checksum=LONG,
    last_load=TIME,
    batch_id=LONG,
)
# Also covers supply plans, which are tracked as catalog entries with a dedicated feed role.
_CATALOG_ENTRY_SCHEMA = build_schema(
    source_id=TEXT, market_id=LONG, feed_role=TEXT, parameters=TEXT
)
_SUPPLY_PLAN_ROLE = "supply_plan"

LandedFrames = Mapping[FeedKind, DataFrame]


def get_affected_catalog(
    catalog_df: DataFrame,
    changed_df: DataFrame,
    driver_roles: Sequence[str] = SERIES.roles,
) -> DataFrame:
    """Return the instruments affected by the entries in ``changed_df``, plus the drivers they need.

    An instrument is affected by changes to its own rows or to any source in its market that has
    one of the ``driver_roles``.
    """
    changed_df = select_sources(changed_df, "price", *driver_roles)
    is_driver = F.col("feed_role") != "price"
    changed_markets_df = changed_df.groupBy("market_id").agg(
        F.bool_or(is_driver).alias("driver_changed")
    )
    changed_instruments_df = (
        instruments(changed_df)
        .select("source_id")
        .distinct()
        .withColumn("changed", F.lit(True))
    )
    return (
        lookup_join(
            select_sources(catalog_df, "price", *driver_roles),
            changed_markets_df,
            ["market_id"],
        )
        .join(changed_instruments_df, "source_id", "left")
        .where(is_driver | F.col("driver_changed") | F.col("changed"))
        .select("source_id", "market_id", "feed_role")
    )


def to_checksummed_totals(df: DataFrame, kind: FeedKind) -> DataFrame:
    """Convert each value to a single-row total with its ingestion time and an additive checksum."""
    row_totals_df = monthly.to_row_totals(
        df, kind, F.col("ingested_at").alias("last_load")
    )
    return row_totals_df.withColumn(
        "checksum", F.shiftright(F.xxhash64("month", "total"), 32)
    )


def added_up(groups: GroupedData) -> DataFrame:
    """Aggregate row-level or partially aggregated totals into one row per group."""
    sums = (F.sum(name).alias(name) for name in ("total", "row_count", "checksum"))
    return groups.agg(*sums, F.max("last_load").alias("last_load"))


class _MartGroup(NamedTuple):
    """Marts derived from one shared ``plan`` over the catalog and the totals of ``kinds``."""

    marts: Sequence[Mart]
    plan: Callable[..., DataFrame]
    kinds: Sequence[FeedKind]
    drivers: Sequence[str]


class MartSet:
    """Maintains a namespace's marts and the monthly totals per source that they are built from.

    Totals and marts are bucketed by source, so a change reads and rewrites only the affected
    buckets. Each mart is replaced in a single commit. If an update is interrupted, the next one
    does a full rebuild.
    """

    def __init__(
        self,
        models: Namespace,
        catalog_df: DataFrame,
        supply_plans_df: DataFrame | None = None,
        kept: Sequence[Mart] = MARTS,
    ):
        self.spark = models.spark
        self.catalog = catalog_df
        self._models = models
        self._kept = kept
        self._plans = (
            create_empty_df(self.spark, TABLE_SCHEMAS["supply_plans"])
            if supply_plans_df is None
            else supply_plans_df
        )
        inputs_dir = models.folder / "mart_inputs"
        self.totals = {
            k: KeyedTable(inputs_dir / k.name, _TOTALS_SCHEMA, "source_id")
            for k in FEED_KINDS
        }
        self._built_entries = inputs_dir / "entries"
        self._updates = Journal(inputs_dir / "updates")

    def read(self, mart: Mart) -> DataFrame:
        return mart.files(self._models).read()

    def covered_through(self) -> datetime | None:
        """Return the high watermark: the latest ingestion time reflected in the marts, if any."""
        totals_df = union_all(table.read() for table in self.totals.values())
        return totals_df.agg(F.max("last_load")).first()[0]

    def build(self, snapshots: Mapping[FeedKind, KeyedTable]) -> None:
        """Rebuild all totals and marts from one scan of each landed table."""
        with self._update(_get_snapshot_revisions(snapshots)) as scratch:
            self._build(
                {kind: table.read() for kind, table in snapshots.items()}, scratch
            )

    def catch_up(self, snapshots: Mapping[FeedKind, KeyedTable]) -> None:
        """Update the marts to match a full rebuild after snapshot, catalog or supply plan changes.

        Only snapshot buckets written since the last update are read. Checksums detect which sources
        actually changed, regardless of their row counts and ingestion times. The comparison uses
        one row per source, and only changed sources are re-aggregated by month.
        """
        last_revisions = self._last_update()
        if last_revisions is None:
            self.build(snapshots)
            return

        def sync_changed_totals(kind: FeedKind, scratch: Scratch) -> list[DataFrame]:
            changed_buckets = snapshots[kind].changed_since(
                last_revisions.get(kind.name, 0)
            )
            if not changed_buckets:
                return []
            row_totals_df = to_checksummed_totals(
                snapshots[kind].read(changed_buckets), kind
            )
            changed_sources_df = scratch.materialize(
                _find_unreconciled_sources(
                    row_totals_df, self.totals[kind].read(changed_buckets)
                )
            )
            new_totals_df = lookup_join(
                _aggregate_monthly_totals(row_totals_df),
                changed_sources_df,
                ["source_id"],
                "left_semi",
            )
            self.totals[kind].replace(changed_sources_df, new_totals_df)
            return [changed_sources_df]

        with self._update(_get_snapshot_revisions(snapshots)) as scratch:
            tasks = [partial(sync_changed_totals, kind, scratch) for kind in FEED_KINDS]
            self.refresh(sum(run_concurrently(self.spark, *tasks), []), scratch)

    def advance(self, landed_dfs: LandedFrames, until: datetime | None = None) -> None:
        """Process the rows ingested into append-only tables since the last call.

        If ``until`` is set, only rows ingested before it are included. Rows are selected by
        ingestion time, not event date, and both bounds are pushed down to the scans. The watermark
        never moves backwards, and repeated calls are idempotent.
        """
        ingested_at = F.col("ingested_at")
        batch_filter = (
            F.lit(True) if until is None else ingested_at < timestamp_ntz_lit(until)
        )
        is_built = self._last_update() is not None
        if is_built and (watermark := self.covered_through()) is not None:
            batch_filter &= ingested_at > timestamp_ntz_lit(watermark)

        def merge_new_totals(kind: FeedKind, scratch: Scratch) -> DataFrame:
            new_totals_df = scratch.materialize(
                _aggregate_monthly_totals(
                    to_checksummed_totals(landed_dfs[kind].where(batch_filter), kind)
                )
            )
            self.totals[kind].merge(new_totals_df, _aggregate_monthly_totals)
            return new_totals_df

        with self._update() as scratch:
            if is_built:
                tasks = [
                    partial(merge_new_totals, kind, scratch) for kind in FEED_KINDS
                ]
                self.refresh(run_concurrently(self.spark, *tasks), scratch)
            else:
                self._build(
                    {kind: df.where(batch_filter) for kind, df in landed_dfs.items()},
                    scratch,
                )

    def leave_snapshots(self) -> None:
        """Mark the totals as out of sync with the snapshots, so the next update is a full rebuild."""
        if self._last_update() is not None:
            self._updates.append(revisions=None)

    def refresh(
        self, changed_source_dfs: Sequence[DataFrame], scratch: Scratch
    ) -> None:
        """Rebuild the instruments affected by changed sources or edited catalog entries."""
        previous_entries_df = read_table(self._built_entries, _CATALOG_ENTRY_SCHEMA)
        edited_entries_df = _symmetric_difference(
            self._entries(), previous_entries_df, _CATALOG_ENTRY_SCHEMA.names
        ).withColumn("edited", F.lit(True))
        matched_entry_dfs = (
            self._entries().join(df, "source_id", "left_semi")
            for df in changed_source_dfs
        )
        changed_df = scratch.materialize(
            union_all([edited_entries_df, *matched_entry_dfs], fill_missing=True)
        )
        changed_roles, edit_count = changed_df.agg(
            F.collect_set("feed_role"), F.count("edited")
        ).first()

        def rebuild_group(group: _MartGroup) -> None:
            catalog_df = scratch.materialize(
                get_affected_catalog(self.catalog, changed_df, group.drivers)
            )
            totals_dfs = [
                self.totals[k].read_keys(select_sources(catalog_df, *k.roles))
                for k in group.kinds
            ]
            keys_df = (
                instruments(catalog_df)
                .union(instruments(changed_df))
                .select("source_id")
            )
            self._store(group, group.plan(catalog_df, *totals_dfs), scratch, keys_df)

        affected_groups = [
            group
            for group in self._families()
            if {"price", *group.drivers} & {*changed_roles}
        ]
        run_concurrently(
            self.spark, *(partial(rebuild_group, group) for group in affected_groups)
        )
        if edit_count:
            replace_table(self._entries(), self._built_entries)

    @contextmanager
    def _update(self, revisions: Mapping[str, int] | None = None) -> Iterator[Scratch]:
        """Wrap an update to the totals, recording the snapshot ``revisions`` once it succeeds."""
        self.leave_snapshots()
        with Scratch(self.spark) as scratch:
            yield scratch
        self._updates.append(revisions=revisions or {})

    def _last_update(self) -> Mapping[str, int] | None:
        """Return the last update's snapshot revisions, or ``None`` if it is missing or incomplete."""
        return (self._updates.latest() or {}).get("revisions")

    def _entries(self) -> DataFrame:
        plan_entries_df = self._plans.select(
            F.col("plan_id").cast("string").alias("source_id"),
            "market_id",
            F.lit(_SUPPLY_PLAN_ROLE).alias("feed_role"),
            F.to_json(F.struct("*")).alias("parameters"),
        )
        source_entries_df = select_sources(self.catalog, *QUOTES.roles, *SERIES.roles)
        return union_all([plan_entries_df, source_entries_df], fill_missing=True)

    def _build(self, landed_dfs: LandedFrames, scratch: Scratch) -> None:
        def write_totals(kind: FeedKind) -> None:
            self.totals[kind].overwrite(
                _aggregate_monthly_totals(to_checksummed_totals(landed_dfs[kind], kind))
            )

        def build_group(group: _MartGroup) -> None:
            totals_dfs = [self.totals[kind].read() for kind in group.kinds]
            self._store(group, group.plan(self.catalog, *totals_dfs), scratch)

        write_entries = partial(replace_table, self._entries(), self._built_entries)
        run_concurrently(
            self.spark,
            write_entries,
            *(partial(write_totals, kind) for kind in FEED_KINDS),
        )
        run_concurrently(
            self.spark, *(partial(build_group, group) for group in self._families())
        )

    def _families(self) -> list[_MartGroup]:
        def build_scored_panel(
            catalog_df: DataFrame, *totals_dfs: DataFrame
        ) -> DataFrame:
            return marts.with_valuation_score(
                marts.build_panel_from_totals(catalog_df, *totals_dfs)
            ).drop(*marts.SCORE_COMPONENTS)

        def build_supply_mart(catalog_df: DataFrame, totals_df: DataFrame) -> DataFrame:
            estimate_df = staging.build_staging_model(
                "stage_supply_estimate", lambda _: self._plans
            )
            return marts.supply_vs_price(catalog_df, totals_df, estimate_df)

        def filter_enabled(*candidates: Mart) -> list[Mart]:
            return [mart for mart in candidates if mart in self._kept]

        groups = [
            _MartGroup(
                filter_enabled(*PANEL_MARTS),
                build_scored_panel,
                [QUOTES, SERIES],
                SERIES.roles,
            ),
            _MartGroup(
                filter_enabled(MARKET_DRIVERS),
                marts.market_drivers,
                [QUOTES],
                monthly.QUOTED_DRIVERS,
            ),
            _MartGroup(
                filter_enabled(SUPPLY_VS_PRICE),
                build_supply_mart,
                [QUOTES],
                [_SUPPLY_PLAN_ROLE],
            ),
        ]
        return [group for group in groups if group.marts]

    def _store(
        self,
        group: _MartGroup,
        df: DataFrame,
        scratch: Scratch,
        keys_df: DataFrame | None = None,
    ) -> None:
        df = scratch.materialize(df) if len(group.marts) > 1 else df
        write_tasks = (
            partial(m.store, self._models, m.read_off(df), keys_df) for m in group.marts
        )
        run_concurrently(self.spark, *write_tasks)


def _aggregate_monthly_totals(parts: DataFrame) -> DataFrame:
    return added_up(parts.groupBy(*MONTH_KEY)).withColumn(
        "batch_id", F.lit(-1).cast("long")
    )


def _find_unreconciled_sources(
    row_totals_df: DataFrame, stored_totals_df: DataFrame
) -> DataFrame:
    """Return the sources whose row count or checksum differs from their stored totals."""
    metric_cols = ("row_count", "checksum")
    negated_df = stored_totals_df.select(
        "source_id", *((-F.col(name)).alias(name) for name in metric_cols)
    )
    return (
        row_totals_df.select("source_id", *metric_cols)
        .union(negated_df)
        .groupBy("source_id")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .where((F.col("row_count") != 0) | (F.col("checksum") != 0))
        .select("source_id")
    )


def _symmetric_difference(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows present in exactly one input. Assumes neither input has duplicates."""
    combined_df = left_df.select(*columns).union(right_df.select(*columns))
    return (
        combined_df.groupBy(*columns).count().where(F.col("count") == 1).drop("count")
    )


def _get_snapshot_revisions(snapshots: Mapping[FeedKind, KeyedTable]) -> dict[str, int]:
    return {kind.name: table.revision() for kind, table in snapshots.items()}
