import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.tables import make_dirty_tables, write_tables
from troylake.runtime.session import setting
from troylake.runtime.sizing import ROWS_PER_SPLIT_SETTING
from troylake.sources.feeds import Feeds
from troylake.storage.tables import BUCKETS_SETTING, KeyedTable
from troylake.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.checkpoint.dir": str(base_dir / "shared"),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table code paths on small inputs.

    Automatic broadcast joins are disabled, a few dozen rows are enough to make a hot key, and the
    time zone has a half-hour UTC offset.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_SPLIT_SETTING, "20")
    session.conf.set(BUCKETS_SETTING, "2")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def bucketed(spark: SparkSession) -> Iterator[None]:
    """Force new tables to use 16 buckets, regardless of their size."""
    with setting(spark, BUCKETS_SETTING, 16):
        yield


@pytest.fixture
def buckets_read(monkeypatch: pytest.MonkeyPatch) -> dict[str, set[int]]:
    """Record the buckets read after this fixture is set up, keyed by table directory name."""
    buckets_by_table = defaultdict(set)
    original_read = KeyedTable._read

    def tracking_read(table, layout, bucket_ids):
        buckets_by_table[Path(str(table.location)).name].update(bucket_ids)
        return original_read(table, layout, bucket_ids)

    monkeypatch.setattr(KeyedTable, "_read", tracking_read)
    return buckets_by_table


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), files=3, **make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy"])
def any_folder(request: pytest.FixtureRequest, messy_folder: str) -> str:
    """Parametrize a test over the largest sample dataset and the dirty dataset."""
    if request.param == "messy":
        return messy_folder
    return str(request.getfixturevalue("sample_data") / "sf0.1")


@pytest.fixture
def folder_of(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a new feed directory from rows keyed by table name.

    Omitted tables are written empty.
    """
    return lambda **tables: write_tables(tmp_path_factory.mktemp("feeds"), **tables)


@pytest.fixture
def feeds_of(
    spark: SparkSession, folder_of: Callable[..., str]
) -> Callable[..., Feeds]:
    return lambda **tables: Feeds(spark, folder_of(**tables))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)
