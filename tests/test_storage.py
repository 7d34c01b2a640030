"""Tests that table writes are atomic and rewrite only the affected files."""

import os
import re
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.tables import make_log_entry
from troylake.jobs.mart_tables import MARKET_SUMMARY
from troylake.runtime.files import Journal, Location
from troylake.runtime.scratch import Scratch, get_checkpoint_dir
from troylake.runtime.session import setting
from troylake.schemas import LONG, TABLE_SCHEMAS, MissingTableError, build_schema
from troylake.sources.feeds import Feeds
from troylake.storage.audit import AuditLog
from troylake.storage.batches import BatchPartitionedTable
from troylake.storage.lease import LeaseHeldError, exclusive_run
from troylake.storage.tables import (
    BUCKET_BYTES_SETTING,
    IncompleteTableError,
    KeyedTable,
    KeyShard,
)
from troylake.storage.warehouse import Warehouse

SCHEMA = build_schema(key=LONG, value=LONG)


@pytest.fixture
def place(spark, tmp_path):
    return Location(spark, str(tmp_path / "a tablé"))


def numbers(spark, *range_args, value=0):
    return (
        spark.range(*range_args)
        .select("id", F.lit(value).cast("long"))
        .toDF("key", "value")
    )


def fail_on_key(key):
    return F.when(F.col("id") == key, F.raise_error("lost executor")).otherwise(1)


def test_replace_rewrites_only_affected_buckets(spark, place):
    table = KeyedTable(place, SCHEMA, "key", buckets=8)
    table.overwrite(numbers(spark, 100))
    files_before = set(table.read().inputFiles())
    table.replace(numbers(spark, 7, 8).select("key"), numbers(spark, 7, 8, value=1))
    assert_same_rows(table.read(), [(key, int(key == 7)) for key in range(100)])
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_large_table_copies_unchanged_rows_until_compaction_is_needed(spark, place):
    table = KeyedTable(place, SCHEMA, "key", buckets=2)
    file_counts = []
    table.overwrite(numbers(spark, 5000))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2k"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "1m"),
    ):
        for start in range(0, 80, 20):
            updates_df = numbers(spark, start, start + 20, value=1)
            table.replace(updates_df.select("key"), updates_df)
            file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [4, 6, 8, 2]
    assert_same_rows(table.read(), [(key, int(key < 80)) for key in range(5000)])


def test_reopened_table_keeps_bucket_count(spark, place):
    KeyedTable(place, SCHEMA, "key", buckets=8).overwrite(numbers(spark, 20))
    reopened = KeyedTable(place, SCHEMA, "key", buckets=3)
    assert [reopened.read_key(key).collect() for key in range(4)] == [
        [(k, 0)] for k in range(4)
    ]


@pytest.mark.parametrize("removed", [1, 3])
def test_replace_with_empty_dataframe_deletes_keys(spark, place, removed):
    table = KeyedTable(place, SCHEMA, "key", buckets=64)
    table.overwrite(numbers(spark, 3))
    table.replace(numbers(spark, removed).select("key"), numbers(spark, 0))
    assert_same_rows(table.read(), numbers(spark, removed, 3))


def test_failed_replace_preserves_existing_rows(spark, place):
    table = KeyedTable(place, SCHEMA, "key", buckets=4)
    table.overwrite(numbers(spark, 50))
    with pytest.raises(Exception, match="lost executor"):
        table.replace(
            numbers(spark, 50).select("key"), numbers(spark, 50, value=fail_on_key(49))
        )
    assert_same_rows(table.read(), numbers(spark, 50))


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, place, monkeypatch
):
    def interrupted_append(*_, **record):
        raise KeyboardInterrupt

    table = KeyedTable(place, SCHEMA, "key", buckets=4)
    table.overwrite(numbers(spark, 5))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Journal, "append", interrupted_append)
        table.overwrite(numbers(spark, 50, value=1))
    assert_same_rows(table.read(), numbers(spark, 5))
    table.replace(numbers(spark, 1).select("key"), numbers(spark, 1, value=2))
    assert_same_rows(table.read(), enumerate([2, 0, 0, 0, 0]))


def test_missing_bucket_raises_incomplete_table_error(spark, place):
    table = KeyedTable(place, SCHEMA, "key", buckets=1)
    keys_df = numbers(spark, 5).select("key")
    table.overwrite(numbers(spark, 5))
    table.partitions()["0",].move_to(place / "_lost")
    pytest.raises(IncompleteTableError, table.read).match("bucket=0 is missing")
    pytest.raises(IncompleteTableError, table.replace, keys_df, numbers(spark, 0))


def test_snapshot_is_readable_after_overwrite_and_old_versions_are_vacuumed(
    spark, place
):
    table = KeyedTable(place, SCHEMA, "key")
    for row_count in range(1, 7):
        snapshot_df = table.read()
        table.overwrite(numbers(spark, row_count))
        assert snapshot_df.count() == row_count - 1
    assert len([name for name in place.names() if name.startswith("version")]) == 3


def test_bucket_count_grows_with_table_size(spark, place):
    table = KeyedTable(place, SCHEMA, "key")
    with setting(spark, BUCKET_BYTES_SETTING, 20_000):
        table.overwrite(numbers(spark, 10))
        assert len(table.partitions()) == 1
        table.merge(numbers(spark, 10, 50_000), lambda df: df)
    assert len(table.partitions()) >= 4
    assert table.changed_since(1) == KeyShard()
    assert table.read().distinct().count() == table.read().count() == 50_000
    assert (table.read_key(7).collect(), len(table.read_key(7).inputFiles())) == (
        [(7, 0)],
        1,
    )


def test_changed_shard_prunes_table_with_different_bucket_count(spark, place):
    coarse_table, fine_table = (
        KeyedTable(place / str(n), SCHEMA, "key", buckets=n) for n in (4, 8)
    )
    for table in (coarse_table, fine_table):
        table.overwrite(numbers(spark, 100))
    assert not coarse_table.changed_since(1)
    coarse_table.replace(numbers(spark, 7, 8).select("key"), numbers(spark, 0))
    shard = coarse_table.changed_since(1)
    assert len(fine_table.read(shard).inputFiles()) == 2
    assert fine_table.read(shard).exceptAll(coarse_table.read(shard)).collect() == [
        (7, 0)
    ]


def test_overwrite_preserves_catalog_entry(spark, warehouse):
    table_name = warehouse.models.qualified("figures")
    warehouse.models.store("figures", numbers(spark, 1)).collect()
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('team' = 'metals')")
    assert warehouse.models.store("figures", numbers(spark, 2)).count() == 2
    assert ("team", "metals") in spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()


def test_rejects_same_warehouse_name_at_different_location(spark, place, tmp_path):
    original = Warehouse.scratch(spark, str(place))
    original.models.store("figures", numbers(spark, 1))
    assert (
        Warehouse(spark, f"file://{place}/", original.name)
        .models.table("figures")
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="choose another name"):
        Warehouse(spark, tmp_path / "other", original.name).models.table("figures")


def test_catalog_table_overwrite_is_atomic(spark, warehouse):
    warehouse.models.store("figures", numbers(spark, 50))
    with pytest.raises(Exception, match="lost executor"):
        warehouse.models.store("figures", numbers(spark, 50, value=fail_on_key(49)))
    assert_same_rows(warehouse.models.table("figures"), numbers(spark, 50))
    assert warehouse.models.store("figures", numbers(spark, 2)).count() == 2
    assert (
        warehouse.models.store("figures", numbers(spark, 5).where("key < 0")).count()
        == 0
    )


def make_market_summary(spark, num_months):
    columns = {
        "source_id": F.lit("AU"),
        "month": F.add_months(F.lit("2020-01-01"), "id"),
    }
    return spark.range(num_months).withColumns(columns).to(MARKET_SUMMARY.schema)


def count_summary_rows_and_partitions(warehouse):
    """Return the market summary's row and partition counts as seen through Spark SQL."""
    table_name = warehouse.models.qualified(MARKET_SUMMARY.name)
    sql = warehouse.spark.sql
    return (
        sql(f"SELECT * FROM {table_name}").count(),
        sql(f"SHOW PARTITIONS {table_name}").count(),
    )


def test_rebuild_drops_stale_partitions_without_extra_spark_jobs(spark, warehouse):
    MARKET_SUMMARY.store(warehouse.models, make_market_summary(spark, 60))
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    MARKET_SUMMARY.store(warehouse.models, make_market_summary(spark, 1))
    assert scheduler.numTotalJobs() - jobs_before <= 3
    assert count_summary_rows_and_partitions(warehouse) == (1, 1)


@pytest.mark.parametrize(
    "step", ["CREATE TABLE", " ADD ", "summary RENAME", r"draft\w+ RENAME"]
)
def test_metastore_failure_during_rebuild_leaves_table_consistent(
    spark, warehouse, monkeypatch, step
):
    original_sql = spark.sql

    def failing_sql(statement):
        if re.search(step, statement):
            raise OSError("the metastore is away")
        return original_sql(statement)

    MARKET_SUMMARY.store(warehouse.models, make_market_summary(spark, 6))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="metastore"):
        patch.setattr(spark, "sql", failing_sql)
        MARKET_SUMMARY.store(warehouse.models, make_market_summary(spark, 2))
    assert count_summary_rows_and_partitions(warehouse) == (6, 6)
    MARKET_SUMMARY.publish(warehouse.models)
    assert count_summary_rows_and_partitions(warehouse) == (2, 2)
    catalog_tables = spark.catalog.listTables(warehouse.models.name)
    assert [table.name for table in catalog_tables if not table.isTemporary] == [
        MARKET_SUMMARY.name
    ]


def test_does_not_overwrite_managed_table_with_same_name(spark, warehouse):
    warehouse.models.store("first", numbers(spark, 1))
    numbers(spark, 3).write.saveAsTable(warehouse.models.qualified("theirs"))
    with pytest.raises(ValueError, match="didn't create"):
        warehouse.models.store("theirs", numbers(spark, 1))
    assert_same_rows(warehouse.models.table("theirs"), numbers(spark, 3))


def test_missing_table_error_lists_available_tables(spark, warehouse, tmp_path):
    numbers(spark, 1).write.parquet(str(tmp_path / "supply_plans.parquet"))
    with pytest.raises(
        MissingTableError, match="'daily_quotes' is missing.*: supply_plans"
    ):
        Feeds(spark, tmp_path).read("daily_quotes")
    warehouse.models.store("figures", numbers(spark, 1))
    with pytest.raises(
        MissingTableError, match="'market_summary' is missing.*: figures"
    ):
        warehouse.models.table("market_summary")


def test_rejects_sql_injection_in_warehouse_name(spark, tmp_path):
    with pytest.raises(ValueError, match="warehouse name"):
        Warehouse(spark, tmp_path, "x; DROP DATABASE y")


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert str(get_checkpoint_dir(spark)) == str(checkpoint_dir)
    other_scratch_df = Scratch(spark).materialize(numbers(spark, 2))
    with Scratch(spark) as scratch:
        scratch.materialize(numbers(spark, 2))
        assert (checkpoint_dir / scratch.name).exists()
    assert not (checkpoint_dir / scratch.name).exists()
    assert other_scratch_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_journal_preserves_record_order(place):
    journal = Journal(place)
    assert journal.latest() is None
    for number in range(11):
        journal.append(number=number)
    assert [record["number"] for record in Journal(place).records()] == list(range(11))


def test_only_one_run_holds_the_lease(place):
    with exclusive_run(place), pytest.raises(LeaseHeldError), exclusive_run(place):
        pass
    with exclusive_run(place):
        pass


def test_exactly_one_concurrent_run_acquires_the_lease(place):
    barrier = threading.Barrier(2, timeout=30)

    def try_acquire_lease(_):
        barrier.wait()
        try:
            with exclusive_run(place):
                barrier.wait()
                return 1
        except LeaseHeldError:
            barrier.wait()
            return 0

    with ThreadPoolExecutor(2) as pool:
        assert all(sum(pool.map(try_acquire_lease, range(2))) == 1 for _ in range(50))


def test_lease_holder_detects_takeover_but_ignores_failed_acquisition(place):
    with pytest.raises(LeaseHeldError, match="taken over"), exclusive_run(
        place
    ) as check_lease:
        with pytest.raises(LeaseHeldError, match="holds"), exclusive_run(place):
            pass
        check_lease()
        with exclusive_run(place, seconds=0.001):
            taken_over = True
    assert taken_over


def test_abandoned_lease_expires(place):
    heartbeat_file = place / "_leases" / "00000001" / "alive"
    heartbeat_file.touch()
    with pytest.raises(LeaseHeldError), exclusive_run(place):
        pass
    os.utime(str(heartbeat_file), (0, 0))
    with exclusive_run(place):
        assert heartbeat_file.exists()


def test_audit_append_is_idempotent_and_preserves_existing_files(spark, warehouse):
    row = make_log_entry(
        "AU", "2026-01-01", "FAILED", error_message=' "Süd"\r\n' + "x" * 20_000
    )
    entries_df = spark.createDataFrame([row, row], TABLE_SCHEMAS["ingestion_log"])
    audit_log = AuditLog(warehouse.landing)
    audit_log.append(entries_df, "first")
    first_files = set(audit_log.read().inputFiles())
    audit_log.append(entries_df, "second")
    audit_log.append(entries_df, "second")
    assert first_files < set(audit_log.read().inputFiles())
    assert_same_rows(
        warehouse.landing.table("ingestion_log").drop("load_id"),
        entries_df.union(entries_df),
    )


def test_retried_load_keeps_audit_entries_from_first_attempt(spark, warehouse):
    audit_log = AuditLog(warehouse.landing)
    for timestamp in ("2026-01-01 06:00", "2026-01-01 06:05"):
        audit_log.append(
            spark.createDataFrame(
                [make_log_entry("AU", timestamp)], TABLE_SCHEMAS["ingestion_log"]
            ),
            "day-1",
        )
    assert audit_log.read().count() == 2


@pytest.mark.parametrize(("failures", "stored"), [(2, 1), (3, 0)])
def test_audit_append_makes_up_to_three_attempts(
    spark, warehouse, monkeypatch, failures, stored
):
    original_add = BatchPartitionedTable.add
    retry_delays = []

    def flaky_add(table, batch, rows):
        if len(retry_delays) < failures:
            raise OSError("storage is away")
        original_add(table, batch, rows)

    monkeypatch.setattr(BatchPartitionedTable, "add", flaky_add)
    audit_log = AuditLog(warehouse.landing, sleep=retry_delays.append)
    entries_df = spark.createDataFrame(
        [make_log_entry("AU", "2026-01-01")], TABLE_SCHEMAS["ingestion_log"]
    )
    if stored:
        audit_log.append(entries_df, "load")
    else:
        with pytest.raises(OSError, match="storage is away"):
            audit_log.append(entries_df, "load")
    assert (retry_delays, audit_log.read().count()) == ([2, 2], stored)
