"""Helpers for filtering and joining by the roles and markets in the feed catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.operators.joins import lookup_join
from troylake.runtime.sizing import fits_broadcast


def select_sources(catalog: DataFrame, *roles: str) -> DataFrame:
    """Return ``source_id, market_id, feed_role`` for sources with one of the given ``roles``."""
    return catalog.where(F.col("feed_role").isin(*roles)).select(
        "source_id", "market_id", "feed_role"
    )


def instruments(catalog: DataFrame) -> DataFrame:
    """Return ``source_id, market_id`` for the price sources."""
    return select_sources(catalog, "price").drop("feed_role")


def prefilter_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Filter ``df`` to ``sources`` with a semi join, but only if their IDs can be broadcast.

    This is a best-effort optimization that never shuffles: callers must still join after aggregating.
    """
    ids = sources.select("source_id")
    return (
        df.join(F.broadcast(ids), "source_id", "left_semi")
        if fits_broadcast(ids)
        else df
    )


def join_market(
    df: DataFrame, market_metrics: DataFrame, period_cols: Sequence[str], how: str
) -> DataFrame:
    """Join per-source rows to market-level metrics on ``market_id`` and ``period_cols``."""
    return lookup_join(df, market_metrics, ["market_id", *period_cols], how)
