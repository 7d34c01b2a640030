"""Helpers for building a Spark session or working with one that the caller owns."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

import troylake

T = TypeVar("T")

FORCE_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    FORCE_SKEW_SETTING: "true",
    # The default launches a separate listing task for each monthly partition of a mart.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "troylake") -> SparkSession:
    """Return the active session, or start one with the recommended settings."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def set_conf_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a session config that a lazy plan relies on, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Override a session config for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle.

    Every step runs to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, shipping them with the tasks that call them.

    Executors then need NumPy and PyArrow, but no installed copy of the package.
    """
    cloudpickle.register_pickle_by_value(troylake)
