"""Test the marts against a hand-calculated example and edge cases."""

import math

import pytest

from tests.comparing import assert_same_rows, to_sorted_rows
from tests.tables import (
    to_date,
    month,
    make_observation,
    make_quote,
    source,
    make_example_tables,
)
from troylake.plans import marts
from troylake.queries import dashboard, quality, staging
from troylake.queries import marts as mart_queries


@pytest.fixture
def example(folder_of):
    return folder_of(**make_example_tables())


@pytest.fixture
def panel_of(feeds_of):
    """Return a factory for a single-instrument panel from monthly lists (``None`` = missing)."""

    def build_panel(prices, rates, reserves=None):
        drivers = {"real_rate": rates, "fx": [1.0] * len(rates)}
        drivers["reserves"] = reserves or drivers["fx"]
        feeds = feeds_of(
            feed_catalog=[source("AU"), *(source(role, role) for role in drivers)],
            daily_quotes=[
                make_quote("AU", month(n), price) for n, price in enumerate(prices)
            ],
            macro_observations=[
                make_observation(role, month(n), value)
                for role, values in drivers.items()
                for n, value in enumerate(values)
            ],
        )
        return marts.panel(*feeds.market_data)

    return build_panel


def collect_by_month(df, column):
    return [row[column] for row in df.orderBy("month").collect()]


def test_market_summary_matches_example(spark, example):
    summary_df = mart_queries.market_summary(spark, example)
    assert collect_by_month(summary_df, "avg_gold_price_usd") == [
        1500,
        1600,
        1550,
        1700,
        1750,
        1800,
        1919,
    ]
    assert collect_by_month(summary_df, "gold_price_eur") == pytest.approx(
        [1200, 1280, 1409.090909, 1700, None, 1125, None]
    )
    assert collect_by_month(summary_df, "total_gold_reserves_tonnes") == pytest.approx(
        [31103.522, 34213.874, 34369.392, 34524.909, 34835.944, 35458.015, None]
    )
    assert collect_by_month(summary_df, "rolling_corr_12m") == pytest.approx(
        [None, -1, None, -0.960769, -0.905726, -0.930470, None]
    )


def test_valuation_index_matches_example(spark, example):
    assert_same_rows(
        mart_queries.valuation_index(spark, example),
        [
            ("price", to_date("2020-02-01"), 1600.0, 44.0),
            ("price", to_date("2020-04-01"), 1700.0, 69.411534),
            ("price", to_date("2020-05-01"), 1750.0, 63.585885),
            ("price", to_date("2020-06-01"), 1800.0, 68.957049),
        ],
    )


def test_market_drivers_are_not_forward_filled(spark, example):
    rows = mart_queries.market_drivers(spark, example).orderBy("market_month").collect()
    all_null = (None, None, None)
    assert [row[3:] for row in rows] == [
        (290, 97, None),
        (None, None, 1.5),
        *[all_null] * 5,
    ]


def test_yearly_price_averages_daily_not_monthly_prices(spark, example):
    actual_df = mart_queries.supply_vs_price(spark, example)
    assert_same_rows(actual_df, [("price", 2020, 3700.0, 1693.111111)])


def test_kpi_snapshot_uses_latest_available_value_per_metric(spark, example):
    (row,) = dashboard.kpi_snapshot(spark, example).collect()
    assert row[2:] == pytest.approx((1938, 2.0, -0.930470, 68.957049, 35458.015))


def test_example_passes_all_quality_checks(spark, example):
    assert quality.staging_quality_report(spark, example, strict=True).count() == 18
    assert quality.mart_quality_report(spark, example, strict=True).count() == 20


@pytest.mark.parametrize(
    ("start", "end", "months"),
    [
        ("2020-03-15", "2020-06-01", [4, 5, 6]),
        (None, "2020-03-31", [2, 3]),
        ("2020-07-01", None, [7]),
    ],
)
def test_period_overview_includes_months_starting_in_range(
    spark, example, start, end, months
):
    overview_df = dashboard.period_overview(
        spark, example, to_date(start), to_date(end)
    )
    assert [
        month_start.month for month_start in collect_by_month(overview_df, "month")
    ] == months


@pytest.mark.parametrize(("rates", "score"), [([1.0, 2.0], 35), ([2.0, 1.0], 65)])
def test_two_months_give_one_score_with_neutral_components(panel_of, rates, score):
    index_df = marts.valuation_index(panel_of([10.0, 11.0], rates))
    assert collect_by_month(index_df, "valuation_score") == pytest.approx([score])


def test_constant_rate_has_no_correlation(panel_of):
    panel_df = panel_of([10.0, 12.0, 11.0, 15.0], [0.1] * 4)
    assert marts.price_rate_correlation(panel_df).isEmpty()
    assert marts.market_summary(panel_df).count() == 4


def test_rolling_window_spans_twelve_rows_regardless_of_month_gaps(panel_of):
    prices = [float(n * n % 7 + 10) for n in range(14)]
    rates = [None if n == 5 else float(n % 4) for n in range(14)]
    baseline, first_price_changed = (
        collect_by_month(
            marts.price_rate_correlation(panel_of(series, rates)), "rolling_corr_12m"
        )
        for series in (prices, [99.0, *prices[1:]])
    )
    assert baseline[-2] != pytest.approx(first_price_changed[-2])
    assert baseline[-1] == pytest.approx(first_price_changed[-1])


def test_correlation_is_symmetric_and_scale_invariant(panel_of):
    x = [3.0, 1.0, 4.0, 1.5, 9.0]
    y = [2.0, 7.0, 1.0, 8.0, 2.5]
    baseline_df, swapped_and_scaled_df = (
        marts.price_rate_correlation(panel_df).select("month", "rolling_corr_12m")
        for panel_df in (panel_of(x, y), panel_of([1000 * value + 5 for value in y], x))
    )
    assert_same_rows(baseline_df, swapped_and_scaled_df)


def test_new_extreme_changes_past_scores_only_with_look_ahead(panel_of):
    prices = [1.0, 3.0, 2.0, 5.0]
    rates = [4.0, 1.0, 2.0, 0.0]
    reserves = [1.0, 2.0, 3.0, 50.0]
    before_df = panel_of(prices[:3], rates, reserves)
    after_df = panel_of(prices, rates, reserves)

    def get_first_scores(panel_df, look_ahead):
        return collect_by_month(
            marts.get_scored_months(panel_df, look_ahead=look_ahead), "valuation_score"
        )[:2]

    assert get_first_scores(before_df, True) != get_first_scores(after_df, True)
    assert get_first_scores(before_df, False) == get_first_scores(after_df, False)


def test_nan_correlation_row_is_dropped_but_still_affects_min_max_scaling(spark):
    metrics = [(0.0, math.nan), (10.0, 0.0), (20.0, 0.0)]
    summary_df = spark.createDataFrame(
        [("AU", to_date(month(n)), 1.0, 1.0, *row) for n, row in enumerate(metrics)],
        "source_id string, month date, avg_gold_price_usd double, avg_fx_usd_eur double, "
        "total_gold_reserves_tonnes double, rolling_corr_12m double",
    )
    index_df = marts.valuation_index(summary_df, marts.IndexWeights(1, 0, 0))
    assert collect_by_month(index_df, "valuation_score") == [50, 100]


def test_demand_placeholder_is_uniform_and_depends_only_on_key(
    spark, sample_data, folder_of
):
    rows = to_sorted_rows(
        staging.stage_demand_estimate(spark, str(sample_data / "sf0.01"))
    )
    bins = [int((tonnes - 1100) // 10) for *_, tonnes in rows]
    assert set(bins) == set(range(10))
    assert all(
        0.08 < bins.count(bin_index) / len(rows) < 0.12 for bin_index in range(10)
    )

    source_id, quarter, *_ = expected_row = next(row for row in rows if row[1])
    single_source_folder = folder_of(
        feed_catalog=[source(source_id, market_id=5)],
        daily_quotes=[make_quote(source_id, quarter.replace(day=9).isoformat(), 1.0)]
        * 2,
    )
    assert to_sorted_rows(
        staging.stage_demand_estimate(spark, single_source_folder)
    ) == [expected_row]
