"""Test queries on small inputs against hand-computed results.

The cases cover ties, gaps and boundary conditions. Expected correlations are computed with the
standard library, so no expected value depends on this package or its SQL.
"""

from statistics import correlation, mean, median

import pytest

from tests.comparing import assert_same_rows
from tests.tables import (
    to_date,
    make_log_entry,
    to_datetime,
    month,
    make_observation,
    make_quote,
    make_response,
    source,
)
from troylake.queries.registry import QUERIES


@pytest.fixture
def run(spark, folder_of):
    return lambda query_name, **tables: QUERIES[query_name](spark, folder_of(**tables))


def first(month_offset: int):
    return to_date(month(month_offset))


def timestamp_str_at(hour: int) -> str:
    return f"2026-01-{1 + hour // 24:02d} {hour % 24:02d}:00"


def datetime_at(hour: int):
    return to_datetime(timestamp_str_at(hour))


def compute_valuation_scores(prices, rates, reserves=None):
    """Build input tables for one market with monthly price, real rate, FX and reserves series.

    A constant driver contributes half of its maximum points to the valuation score.
    """
    series = {
        "real_rate": rates,
        "fx": [1] * len(rates),
        "reserves": reserves or [1] * len(rates),
    }
    prices = prices if isinstance(prices, dict) else {"AU": prices}
    return {
        "feed_catalog": [
            *map(source, prices),
            *(source(role, role) for role in series),
        ],
        "daily_quotes": [
            make_quote(source_id, month(n), x)
            for source_id in prices
            for n, x in enumerate(prices[source_id])
        ],
        "macro_observations": [
            make_observation(role, month(n), x)
            for role in series
            for n, x in enumerate(series[role])
        ],
    }


def test_source_freshness(run):
    log = [
        make_log_entry("day old", timestamp_str_at(1)),
        make_log_entry("day old", timestamp_str_at(1), "FAILED"),
        make_log_entry("older", timestamp_str_at(0)),
    ]
    log += [make_log_entry("older", timestamp_str_at(2), "FAILED")] * 2
    log += [
        make_log_entry("never", timestamp_str_at(3), "FAILED"),
        make_log_entry("unlisted", timestamp_str_at(25)),
    ]
    catalog = [*map(source, ["day old", "older", "never", "idle"])]
    assert_same_rows(
        run("source_freshness", feed_catalog=catalog, ingestion_log=log),
        [
            ("day old", datetime_at(1), datetime_at(1), 0, 24.0, False),
            ("older", datetime_at(2), datetime_at(0), 2, 25.0, True),
            ("never", datetime_at(3), None, 1, None, True),
            ("idle", None, None, 0, None, True),
        ],
    )


def test_ingestion_outages(run):
    log = [
        make_log_entry("AU", timestamp_str_at(hour), "FAILED")
        for hour in (1, 1, 50, 51, 52)
    ] + [make_log_entry("AU", timestamp_str_at(51))]
    assert_same_rows(
        run("ingestion_outages", ingestion_log=log),
        [
            ("AU", datetime_at(1), datetime_at(50), 2, datetime_at(51)),
            ("AU", datetime_at(52), datetime_at(52), 1, None),
        ],
    )


def test_audit_reconciliation(run):
    log = [
        make_log_entry("tied", timestamp_str_at(1), row_count=count) for count in (1, 2)
    ]
    log += [
        make_log_entry("tied", timestamp_str_at(0), row_count=9),
        make_log_entry("tied", timestamp_str_at(2), "FAILED"),
    ]
    log += [
        make_log_entry("lost", timestamp_str_at(0), row_count=3),
        make_log_entry("extra", timestamp_str_at(0)),
    ]
    raw_tables = {
        "daily_quotes": [
            make_quote(source_id, None, None)
            for source_id in ("tied", "extra", "quiet")
        ],
        "macro_observations": [make_observation("tied", None, None)],
    }
    assert_same_rows(
        run("audit_reconciliation", ingestion_log=log, **raw_tables),
        [
            ("tied", 2, 2, 0, "match"),
            ("lost", 3, 0, -3, "fewer_held"),
            ("extra", 0, 1, 1, "more_held"),
            ("quiet", None, 1, None, "unlogged"),
        ],
    )


def test_check_not_null(run):
    quotes = [make_quote("AU", None, 1.0, timestamp_str_at(1), volume=1)] * 2
    quotes += [
        make_quote("AU", month(0), 1.0, timestamp_str_at(2)),
        make_quote("AU", month(0), 1.0, timestamp_str_at(3), volume=0),
    ]
    assert_same_rows(
        run(
            "check_not_null",
            daily_quotes=quotes,
            macro_observations=[
                make_observation("fx", month(0), None, timestamp_str_at(4))
            ],
        ),
        [
            ("daily_quotes", "AU", "quote_date", 2, 4, datetime_at(1)),
            ("daily_quotes", "AU", "volume", 1, 4, datetime_at(2)),
            ("macro_observations", "fx", "obs_value", 1, 1, datetime_at(4)),
        ],
    )


def test_check_unique(run):
    quotes = [make_quote("AU", month(0), close) for close in (1.0, 1.0, 2.0, None)]
    quotes += [make_quote("AU", None, 1.0)] * 2 + [make_quote("au", month(0), 1.0)]
    null_observations = [make_observation("fx", month(1), None)] * 2
    assert_same_rows(
        run("check_unique", daily_quotes=quotes, macro_observations=null_observations),
        [
            ("daily_quotes", "AU", first(0), 4, 2),
            ("macro_observations", "fx", first(1), 2, 0),
        ],
    )


def test_check_references(run):
    roles = ("real_rate", "fx", "reserves", "dollar_index", "yield_10y")
    assert_same_rows(
        run(
            "check_references",
            feed_catalog=[
                source("AU"),
                *(source(role, role) for role in roles),
                source("far", "etf", 2),
            ],
            daily_quotes=[
                make_quote(source_id, None, None)
                for source_id in ("AU", "AU", "AU ", *roles)
            ],
            ingestion_log=[make_log_entry("gone", timestamp_str_at(0))] * 2,
        ),
        [
            ("unknown_source", "AU ", "daily_quotes", 1),
            ("unknown_source", "gone", "ingestion_log", 2),
            ("no_data", "far", "etf", 0),
            ("missing_driver", "AU", "etf", 2),
        ],
    )


def test_snapshot_revisions(run):
    bars = [(month(0), 1.0), (month(1), 0.5), (month(1), 1.0 + 1e-12), (month(3), 4.0)]
    assert_same_rows(
        run(
            "snapshot_revisions",
            feed_catalog=[source("AU"), source("down")],
            daily_quotes=[
                make_quote(source_id, month(n), 1.0)
                for source_id in ("AU", "down")
                for n in range(3)
            ],
            quote_responses=[
                make_response("AU", [*bars, (month(2), None)]),
                make_response("down", error="503"),
            ],
        ),
        [
            ("AU", first(1), "changed", 1.0, 1.0 + 1e-12),
            ("AU", first(2), "removed", 1.0, None),
            ("AU", first(3), "added", None, 4.0),
        ],
    )


def test_observation_vintages(run):
    loads = [(0, 1.0), (1, 1.0), (2, 1.0), (2, 2.0), (3, None), (4, 1.0), (4, 1.0)]
    observations = [
        make_observation("fx", month(0), value, timestamp_str_at(hour))
        for hour, value in loads
    ]
    assert_same_rows(
        run("observation_vintages", macro_observations=observations).drop(
            "source_id", "period_date"
        ),
        [
            (1, 1.0, datetime_at(0), datetime_at(2)),
            (2, 2.0, datetime_at(2), datetime_at(4)),
            (3, 1.0, datetime_at(4), None),
        ],
    )


def test_macro_gap_fill(run):
    rows = [("a", "2020-01-31", 1.0), ("a", month(0), 4.0), ("a", month(0), 4.0)]
    rows += [("a", month(2), 7.0), ("b", month(3), 9.0), ("b", month(9), None)]
    assert_same_rows(
        run(
            "macro_gap_fill",
            macro_observations=[make_observation(*row) for row in rows],
        ),
        [
            *(("a", first(n), x, n % 2) for n, x in enumerate([3.0, 3.0, 7.0, 7.0])),
            ("b", first(3), 9.0, 0),
        ],
    )


def test_reserve_accumulation(run):
    tonnes = [("a", month(0), 10), ("a", month(24), 25), ("a", month(24), 20)]
    tonnes += [("a", month(36), 99), ("a", "2023-01-02", 30)]
    tonnes += [("b", month(24), -25), ("b", month(36), 10)]
    assert_same_rows(
        run(
            "reserve_accumulation",
            feed_catalog=[source(source_id, "reserves") for source_id in "ab"],
            macro_observations=[
                make_observation(source_id, period_date, x * 0.0321507)
                for source_id, period_date, x in tonnes
            ],
        ).drop("market_id"),
        [
            ("a", first(0), 10.0, None, None, 1.0),
            ("a", first(24), 25.0, None, None, None),
            ("b", first(24), -25.0, None, None, None),
            ("a", first(36), 30.0, 5.0, 20.0, 0.75),
            ("b", first(36), 10.0, 35.0, None, 0.25),
        ],
    )


def test_period_bars(run):
    closes = [
        ("2020-01-02", 4.0),
        ("2020-01-02", 1.0),
        ("2020-01-31", -2.0),
        ("2020-03-31", 7.0),
    ]
    quotes = [make_quote("AU", *row) for row in (*closes, ("2020-04-01", 9.0))]
    quotes.append(make_quote("AU", "2020-04-01", 3.0, timestamp_str_at(0)))
    assert_same_rows(
        run("period_bars", daily_quotes=quotes).drop("source_id"),
        [
            ("month", first(0), 4.0, 4.0, -2.0, -2.0, 1.0, 2),
            ("month", first(2), 7.0, 7.0, 7.0, 7.0, 7.0, 1),
            ("month", first(3), 3.0, 3.0, 3.0, 3.0, 3.0, 1),
            ("quarter", first(0), 4.0, 7.0, -2.0, 7.0, 3.0, 3),
            ("quarter", first(3), 3.0, 3.0, 3.0, 3.0, 3.0, 1),
            ("year", first(0), 4.0, 7.0, -2.0, 3.0, 3.0, 4),
        ],
    )


def test_chart_downsample(run):
    # The prices span 200 days, so each bucket covers two days.
    closes = [
        ("01-01", 1.0),
        ("01-02", 4.0),
        ("01-02", 4.0),
        ("01-03", 5.0),
        ("07-18", 6.0),
    ]
    quotes = [make_quote("AU", f"2020-{month_day}", x) for month_day, x in closes] + [
        make_quote("AU", "2021-01-01", None)
    ]
    assert_same_rows(
        run("chart_downsample", feed_catalog=[source("AU")], daily_quotes=quotes).drop(
            "source_id"
        ),
        [
            (0, to_date("2020-01-01"), to_date("2020-01-02"), 1.0, 4.0, 3.0, 3),
            (1, to_date("2020-01-03"), to_date("2020-01-03"), 5.0, 5.0, 5.0, 1),
            (99, to_date("2020-07-18"), to_date("2020-07-18"), 6.0, 6.0, 6.0, 1),
        ],
    )


def test_valuation_as_of(run):
    # A correlation of -1 and a constant FX rate contribute 45 points; reserves add up to 40 more.
    tables = compute_valuation_scores(
        [1, 2, 3, 4], rates=[4, 3, 2, 1], reserves=[1, 1, 2]
    )
    tables["macro_observations"].append(
        make_observation("reserves", month(3), 5.0, at="2025-07-01")
    )
    assert_same_rows(
        run("valuation_as_of", **tables).drop("source_id"),
        [
            (to_date("2025-01-01"), first(2), 85.0, 55.0),
            (to_date("2025-07-01"), first(2), 85.0, 55.0),
            (to_date("2026-01-01"), first(3), 85.0, 85.0),
        ],
    )


def test_valuation_leaders(run):
    # Eleven instruments tie in February. Only two have a price in March, and only one in May.
    prices = dict.fromkeys("abcdefghijZ", [1, 2]) | {
        "j": [1, 2, 3],
        "k": [3, 2, 1, None, -1],
    }
    assert_same_rows(
        run(
            "valuation_leaders",
            **compute_valuation_scores(prices, rates=[5, 4, 3, 2, 1]),
        ),
        [
            *(
                (first(1), rank, source_id, 65.0, None)
                for rank, source_id in enumerate("Zabcdefghi", 1)
            ),
            (first(2), 1, "j", 65.0, 11),
            (first(2), 2, "k", 35.0, 12),
            (first(4), 1, "k", 35.0, None),
        ],
    )


def test_valuation_backtest(run):
    # The score is 65 from February onward. June has no price, so no return starts or ends in June.
    tables = compute_valuation_scores(
        [1, 2, 4, 5, 10, None, 20, 22], rates=[-1, -2, -4, -5, -10, 0, -20, -22]
    )
    returns_1m = [1, 0.25, 1, 0.1]
    returns_3m = [4, 3, 1.2]
    assert_same_rows(
        run("valuation_backtest", **tables),
        [
            (6, 1, 4, mean(returns_1m), 0.625),
            (6, 3, 3, mean(returns_3m), median(returns_3m)),
        ],
    )


def test_valuation_weight_sensitivity(run):
    # Reserves normalize to 0, 1 and 0.2; the other components are constant at 0.5 and 1.
    tables = compute_valuation_scores(
        [1, 2, 3, 4], rates=[4, 3, 2, 1], reserves=[99, 10, 20, 12]
    )
    weights = [
        (a, b, 100 - a - b) for a in range(0, 101, 10) for b in range(0, 101 - a, 10)
    ]
    assert_same_rows(
        run("valuation_weight_sensitivity", **tables).drop("source_id"),
        [
            (a, b, c, *(a * x + b / 2 + c for x in (0, 0.4, 1, 0.2)))
            for a, b, c in weights
        ],
    )


def test_valuation_attribution(run):
    # In March the correlation rises from -1 to 0, and reserves rise from their min to their max.
    result_df = run(
        "valuation_attribution",
        **compute_valuation_scores([1, 2, 1], rates=[3, 2, 1], reserves=[1, 1, 2]),
    )
    assert_same_rows(result_df, [("AU", first(2), 70.0, 40.0, 0.0, -15.0, 25.0)])


def test_correlation_regimes(run):
    # March's correlation is exactly -0.5. May has no rate, and that gap ends the current regime.
    prices = [1, 2, 3, 4, 5, 6]
    rates = [3, 1, 2, 9, None, 9]
    april_corr = correlation(prices[:4], rates[:4])
    june_corr = correlation([1, 2, 3, 4, 6], [3, 1, 2, 9, 9])
    assert_same_rows(
        run("correlation_regimes", **compute_valuation_scores(prices, rates)).drop(
            "source_id"
        ),
        [
            (first(1), first(2), "safe_haven", 2, -0.75),
            (first(3), first(3), "decoupled", 1, april_corr),
            (first(5), first(5), "decoupled", 1, june_corr),
        ],
    )


def test_driver_correlations(run):
    closes = {
        "price": [100 - 3 * n for n in range(12)],
        "crude_oil": [2 * n for n in range(13)],
        "etf": [5] * 12,
        "yield_10y": list(range(11)),
    }
    assert_same_rows(
        run(
            "driver_correlations",
            feed_catalog=[source(role, role) for role in closes],
            daily_quotes=[
                make_quote(role, month(n), x)
                for role in closes
                for n, x in enumerate(closes[role])
            ],
        ),
        [("price", "crude_oil", 12, -1.0, -1.5), ("price", "etf", 12, None, None)],
    )


def test_rate_lead_lag(run):
    # Each month's return is one tenth of the previous month's rate change.
    rate_changes = [1, -2, 0, 3, 1, -1, 2, 0, -3, 1, 2, -1, 4]
    returns = [0.5, *(change / 10 for change in rate_changes[:-1])]
    prices = [100]
    rates = [0]
    for monthly_return, change in zip(returns, rate_changes):
        prices.append(prices[-1] * (1 + monthly_return))
        rates.append(rates[-1] + change)
    assert_same_rows(
        run("rate_lead_lag", **compute_valuation_scores(prices, rates)).drop(
            "source_id"
        ),
        [
            (1, 12, 1.0),
            (0, 13, correlation(returns, rate_changes)),
            (-1, 12, correlation(returns[:-1], rate_changes[1:])),
        ],
    )


def test_mart_profile(run):
    profile_df = run(
        "mart_profile",
        **compute_valuation_scores([1, 2, 3], rates=[3, 2, 1], reserves=[1, 1]),
    )
    counts = {
        (model, column): (row_count, null_count)
        for model, column, row_count, null_count in profile_df.collect()
    }
    assert len(counts) == 27
    assert counts["market_summary", "rolling_corr_12m"] == (3, 1)
    assert counts["market_summary", "total_gold_reserves_tonnes"] == (3, 1)
    assert counts["valuation_index", "valuation_score"] == (1, 0)
    assert counts["market_drivers", "avg_dxy"] == (3, 3)
    assert counts["supply_vs_price", "market_year"] == (0, 0)
