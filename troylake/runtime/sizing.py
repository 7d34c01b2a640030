"""Size estimates used to choose between broadcasting, shuffling and splitting."""

import re

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_SPLIT_SETTING = "spark.troylake.rowsPerSplit"
DEFAULT_ROWS_PER_SPLIT = 25_000

# Maximum number of splits for ordered operations; past this limit, the splits grow instead. It is
# a guaranteed upper bound on every helper table that the operators broadcast or collect.
MAX_SPLITS = 32_768

_BYTES_PER_SCAN_TASK = 128 * 2**20
# Approximate ratio of the size of distinct rows in an aggregation hash table to their size on disk.
_MEMORY_EXPANSION_FACTOR = 64


def get_rows_per_split(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_multiply_rows(df: DataFrame) -> bool:
    """Return whether the plan can multiply rows, as ``explode`` does. Estimates ignore this."""
    return not _get_plan_operators(df).isdisjoint({"Generate", "MapInArrow"})


def is_plain_scan(df: DataFrame) -> bool:
    return _get_plan_operators(df) <= {"Project", "Filter", "Relation"}


def _get_plan_operators(df: DataFrame) -> set[str]:
    plan = df._jdf.queryExecution().optimizedPlan().treeString()
    return set(re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size is known to be within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold and not can_multiply_rows(df)


def repartition_small_scan(df: DataFrame, bytes_per_task: int = 2**18) -> DataFrame:
    """Repartition a small scan with costly per-row work. Large scans already have enough splits."""
    size = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(size // bytes_per_task, cores)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size < cores * _BYTES_PER_SCAN_TASK
        else df
    )


def get_task_count(spark: SparkSession) -> int:
    """Return a partition count for compute-heavy stages that Spark would coalesce based on size.

    Uses ``spark.sql.shuffle.partitions``. If that is unset, only a local session falls back to its
    core count, since a cluster's executors may not have registered yet.
    """
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def estimate_grouping_tasks(df: DataFrame) -> int:
    """Estimate the tasks needed to group ``df`` using about one file split of memory per task.

    Only the size of a scan is known in advance; other plans fall back to ``get_task_count``.
    """
    spark = df.sparkSession
    if not is_plain_scan(df):
        return get_task_count(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_tasks = min(
        estimate_size_bytes(df) * _MEMORY_EXPANSION_FACTOR // split_bytes, MAX_SPLITS
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
