"""Skew-tolerant joins against lookup tables of any size that have few rows per join key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.runtime.scratch import Scratch
from troylake.runtime.session import FORCE_SKEW_SETTING, set_conf_if_unset
from troylake.runtime.sizing import fits_broadcast, is_plain_scan, can_multiply_rows


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are null-filled."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with an inner, left, left_semi or left_anti join.

    The lookup table is broadcast if it is small enough. Otherwise it is shuffled, and adaptive
    query execution splits the skewed partitions of ``df`` at runtime. Both cases are ordinary
    joins, so the caller's filters are pushed down to the scans and ``df`` is read only once.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    set_conf_if_unset(df.sparkSession, FORCE_SKEW_SETTING, "true")
    if not is_plain_scan(lookup_df):
        # Spark skips skew optimization for joins that reuse an upstream partitioning.
        lookup_df = lookup_df.hint("rebalance")
    return df.join(
        lookup_df.hint("merge") if can_multiply_rows(lookup_df) else lookup_df,
        list(on),
        how,
    )


def anti_join(df: DataFrame, keys_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``keys_df``.

    When most keys are excluded, as in a daily refresh, the few remaining keys can still be
    broadcast. This avoids shuffling rows only to drop them. The result reads from ``scratch``.
    """
    join_keys = keys_df.columns
    if fits_broadcast(keys_df) or fits_broadcast(df):
        return lookup_join(df, keys_df, join_keys, "left_anti")
    unmatched_keys_df = scratch.materialize(
        df.select(*join_keys).distinct().join(keys_df, join_keys, "left_anti")
    )
    null_key_df = df.where(reduce(or_, (F.col(name).isNull() for name in join_keys)))
    return lookup_join(df, unmatched_keys_df, join_keys, "left_semi").unionByName(
        null_key_df
    )
