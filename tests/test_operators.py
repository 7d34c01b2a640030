"""Test the generic operators against naive implementations, using data skewed towards one key."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.tables import to_date
from troylake.operators import checks, pairs, rolling, series
from troylake.operators.as_of import AsOfHistory
from troylake.operators.components import find_connected_components
from troylake.operators.joins import lookup_join, anti_join
from troylake.operators.slices import RangeSlices
from troylake.runtime.scratch import Scratch, materialize
from troylake.runtime.session import setting


@pytest.fixture(scope="module")
def skewed(strained):
    """Return ``key, time, value`` rows: two thirds share a hot key, half of them identical."""
    rng = random.Random(1)
    rows = [("hot", 50, 5.0)] * 600
    rows += [("hot", rng.randrange(300), float(rng.randrange(9))) for _ in range(600)]
    rows += [(f"k{n % 150}", rng.randrange(5), rng.random()) for n in range(600)]
    rng.shuffle(rows)
    return materialize(
        strained.createDataFrame(rows, "key string, time int, value double")
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition, with 64 shuffle partitions."""
    session = df.sparkSession
    with (
        setting(session, "spark.sql.adaptive.enabled", "false"),
        setting(session, "spark.sql.shuffle.partitions", 64),
    ):
        sizes = Counter(
            row[-1] for row in df.select("*", F.spark_partition_id()).collect()
        )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_regular_join(strained, skewed, how):
    labels = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("absent", "d"), (None, "e")]
    lookup_df = strained.createDataFrame(labels, "key string, label string")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    totals_df = joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    assert (0, 27_001, 29_999) in totals_df.collect()
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_anti_join_avoids_shuffle_when_removing_most_keys(spark, capsys):
    df = materialize(
        spark.range(200_000).selectExpr("if(id > 0, xxhash64(id), NULL) key", "id")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        remaining_df = anti_join(df, df.where("id >= 3").select("key"), Scratch(spark))
        remaining_df.explain()
        assert sorted(row.id for row in remaining_df.collect()) == [0, 1, 2]
    assert "hashpartitioning" not in capsys.readouterr().out


def test_sliced_lag_matches_window_lag_and_balances_partitions(skewed):
    previous = F.lag("value").over(Window.partitionBy("key").orderBy("time", "value"))
    actual = RangeSlices(skewed, ["key"], ["time", "value"]).with_previous(
        "value", "previous"
    )
    assert_same_rows(actual, skewed.withColumn("previous", previous))
    assert max_partition_share(actual) < 0.2


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_rank_matches_window_rank_and_balances_partitions(skewed, keys):
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("time")))
    actual = RangeSlices(skewed, keys, ["time"]).with_descending_rank("rank")
    assert_same_rows(actual, skewed.withColumn("rank", rank))
    assert max_partition_share(actual) < 0.25


def test_sliced_median_is_exact(skewed):
    actual = RangeSlices(skewed, ["key"], ["value"]).median("median")
    assert_same_rows(actual, skewed.groupBy("key").agg(F.median("value")))


def test_sliced_median_interpolates_across_slice_boundary(strained):
    df = strained.createDataFrame([(1, 1.0), (1, 4.0)] * 200, "key int, value double")
    assert RangeSlices(df, ["key"], ["value"]).median("median").collect() == [(1, 2.5)]


def test_as_of_join_matches_latest_record_regardless_of_age(spark):
    start_dates = [
        to_date(text)
        for text in ("1999-12-31", "2020-01-01", "2020-01-31", "2020-03-15")
    ]
    history = [(1, start, float(n)) for n, start in enumerate(start_dates)] + [
        (2, start_dates[2], 9.0)
    ]
    lookups = [
        (key, to_date("2019-12-20") + timedelta(n))
        for key in (1, 2, 3)
        for n in range(140)
    ]

    def get_effective_rate(key, as_of_date):
        candidates = [
            row[1:] for row in history if row[0] == key and row[1] <= as_of_date
        ]
        return max(candidates, default=(None, None))

    history_df = spark.createDataFrame(history, "key int, since date, rate double")
    rates = AsOfHistory(history_df, ["key"], "since")
    actual = rates.join(
        rates.with_horizon(spark.createDataFrame(lookups, "key int, on date")), "on"
    )
    assert_same_rows(actual, [(*row, *get_effective_rate(*row)) for row in lookups])


@pytest.mark.parametrize("size", [1, 2, 12, 17, 60])
def test_rolling_correlation_is_numerically_stable_on_near_constant_series(spark, size):
    rng = random.Random(size)
    series = {
        "plain": [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(130)],
        "high level": [(1e7 + rng.random(), rng.random() - 1e6) for _ in range(130)],
        "pegged": [(rng.random(), 0.1 if n > 5 else n + 0.5) for n in range(130)],
        "noise only": [(rng.random(), rng.choice([0.3, 0.1 + 0.2])) for _ in range(20)],
    }

    def compute_expected(points):
        columns = list(zip(*points))
        has_variance = all(
            max(col) - min(col) > 1e-9 * max(map(abs, col)) for col in columns
        )
        return len(points), statistics.correlation(*columns) if has_variance else None

    rows = [
        (key, 3 * n, *point) for key in series for n, point in enumerate(series[key])
    ]
    df = spark.createDataFrame(rows, "key string, time int, x double, y double")
    actual = rolling.with_correlation(
        df, "x", "y", rolling.TrailingWindow(["key"], "time", size), "r"
    )
    windows = (series[key][: time // 3 + 1][-size:] for key, time, _, _ in rows)
    assert_same_rows(
        actual,
        [(*row, *compute_expected(points)) for row, points in zip(rows, windows)],
    )


@pytest.mark.parametrize("block_size", [2, 100])
def test_pairwise_correlations_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    series = {
        f"s{n}": {p: rng.random() for p in rng.sample(range(30), 18)} for n in range(8)
    }
    series["flat at first"] = {p: 0.25 if p < 25 else 1e6 for p in range(30)}
    series["early"] = {p: rng.random() for p in range(20)}
    expected = []
    for a, b in combinations(sorted(series), 2):
        common_periods = series[a].keys() & series[b].keys()
        x, y = ([series[name][period] for period in common_periods] for name in (a, b))
        if len(common_periods) >= 10:
            r = (
                statistics.correlation(x, y)
                if len(set(x)) > 1 and len(set(y)) > 1
                else None
            )
            expected.append((7, a, b, len(common_periods), r))

    rows = [
        (7, len(series), name, *point)
        for name in series
        for point in series[name].items()
    ]
    df = spark.createDataFrame(
        rows, ["group", "group_size", "series", "period", "value"]
    )
    assert_same_rows(pairs.compute_pairwise_correlations(df, 10, block_size), expected)


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain = [f"c{n:03d}" for n in range(60)]
    random.Random(3).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *(("z", f"s{n}") for n in range(9)),
        ("self", "self"),
    ]
    actual = find_connected_components(
        spark.createDataFrame(edges * 2, ["node", "neighbour"])
    )
    expected = [(name, "c000") for name in chain if name != "c000"]
    assert_same_rows(
        actual, [*expected, ("z", "s0"), *((f"s{n}", "s0") for n in range(1, 9))]
    )


def test_drop_nulls_keeps_nan(spark):
    df = spark.createDataFrame(
        [(math.nan, 1.0), (None, 1.0), (1.0, None)], "a double, b double"
    )
    assert_same_rows(series.drop_nulls(df, "a", "b"), [(math.nan, 1.0)])


def test_series_operators_accept_arbitrary_keys_and_columns(spark):
    rows = [
        ("a", 1, 1, 0.0, 4),
        ("a", 1, 2, 5.0, 8),
        ("a", 1, 3, 10.0, None),
        ("a", 2, 1, 7.0, 1),
    ]
    df = spark.createDataFrame(
        rows, "desk string, book int, time int, bid double, lots int"
    )
    keys = ["desk", "book"]
    scaled_df = series.with_min_max_scaled(df, keys, {"bid": "scaled"}).select(
        "bid", "scaled"
    )
    assert_same_rows(scaled_df, [(0.0, 0.0), (5.0, 0.5), (10.0, 1.0), (7.0, 0.5)])
    changes_df = series.compute_pct_changes(df, keys, ["time"], "bid").select(
        "bid", "change_pct"
    )
    assert_same_rows(changes_df, [(0.0, None), (5.0, None), (10.0, 100.0), (7.0, 0.0)])
    latest_rows = series.get_latest_values(
        df, keys, ["time"], ["bid", "lots"]
    ).collect()
    assert sorted(latest_rows) == [
        ("a", 1, (3, 10.0), (2, 8)),
        ("a", 2, (1, 7.0), (1, 1)),
    ]


def test_pct_changes_do_not_overflow_on_integers(spark):
    df = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 30_000_001)], "key string, time int, n int"
    )
    changes_df = series.compute_pct_changes(df, ["key"], ["time"], "n")
    assert_same_rows(changes_df.select("change_pct"), [(0.0,), (3e9,)])


def test_checks_count_failing_rows_but_unique_counts_duplicated_values(spark):
    keys = ["a", "a", "a", None, None, "b"]
    values = [-1.0, 0.0, 100.0, 101.0, None, math.nan]
    dirty_df = spark.createDataFrame(
        list(zip("ssssst", keys, values)), ["source_id", "key", "value"]
    )
    checks_by_model = {
        "dirty": [
            checks.Unique("key"),
            checks.NotNull("key"),
            checks.AcceptedRange("value", 0, 100),
            checks.Unique("source_id", within=()),
        ],
        "open bounds": [checks.AcceptedRange("value", 0, inclusive=False)],
        "empty": [checks.Unique("key"), checks.NotNull("key")],
    }
    models = {
        "dirty": dirty_df,
        "open bounds": dirty_df,
        "empty": dirty_df.limit(0).drop("value"),
    }
    report = checks.validate(checks.stack_models(models), checks_by_model)
    assert_same_rows(
        report,
        [
            ("dirty", "key", "unique", 1, False),
            ("dirty", "key", "not_null", 2, False),
            ("dirty", "value", "accepted_range", 3, False),
            ("dirty", "source_id", "unique", 1, False),
            ("open bounds", "value", "accepted_range", 2, False),
            ("empty", "key", "unique", 0, True),
            ("empty", "key", "not_null", 0, True),
        ],
    )
    with pytest.raises(checks.ChecksFailedError, match=r"dirty.key not_null \(2\)"):
        checks.raise_on_failure(report)
