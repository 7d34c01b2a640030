"""Test data quality check options and anomaly detection using synthetic bad data."""

import pytest

from tests.comparing import to_sorted_rows
from tests.tables import to_date, month, make_observation, make_quote, source
from troylake.operators.checks import ChecksFailedError
from troylake.plans.quality import find_range_violations
from troylake.queries import quality
from troylake.schemas import QUOTES


@pytest.mark.parametrize(
    ("bounds", "failing"),
    [
        ({"min_value": 0, "max_value": 1}, [-1, 2]),
        ({"min_value": 0, "max_value": 1, "inclusive": False}, [-1, 0, 1, 2]),
        ({"max_value": 0}, [0.5, 1, 2]),
        ({}, []),
    ],
)
def test_range_bounds_are_optional_and_can_be_exclusive(feeds_of, bounds, failing):
    quotes_df = feeds_of(
        daily_quotes=[make_quote("AU", None, x) for x in (-1, 0, 0.5, 1, 2, None)]
    ).quotes
    violations_df = find_range_violations(quotes_df, QUOTES, "planted", **bounds)
    assert sorted(row.checked_value for row in violations_df.collect()) == failing


@pytest.mark.parametrize(
    "report", [quality.staging_quality_report, quality.mart_quality_report]
)
def test_strict_report_raises_on_null_quote_date(spark, folder_of, report):
    folder = folder_of(
        feed_catalog=[source("AU")], daily_quotes=[make_quote("AU", None, 1.0)]
    )
    with pytest.raises(ChecksFailedError, match=r"not_null \(1\)"):
        report(spark, folder, strict=True)


@pytest.mark.parametrize("scale", [1.0, 0.001])
def test_spike_screen_detects_misplaced_decimal_point_at_any_scale(
    spark, folder_of, scale
):
    closes = [1000.0, 101.0, 99.0, 100.0, 200.0, 100.0, 10.0, 100.0, 100.0]
    quotes = [
        make_quote("AU", month(n), scale * close) for n, close in enumerate(closes)
    ]
    folder = folder_of(feed_catalog=[source("AU")], daily_quotes=quotes)
    spikes_df = quality.price_spike_screen(spark, folder).select("quote_date")
    assert to_sorted_rows(spikes_df) == [(to_date(month(0)),), (to_date(month(6)),)]


def test_frozen_price_requires_ten_consecutive_equal_closes(spark, folder_of):
    closes = [5.0] * 9 + [6.0] + [5.0] * 10
    quotes = [make_quote("AU", month(n), close) for n, close in enumerate(closes)] * 2
    folder = folder_of(feed_catalog=[source("AU")], daily_quotes=quotes)
    frozen_df = quality.frozen_prices(spark, folder)
    assert to_sorted_rows(frozen_df) == [
        ("AU", to_date(month(10)), to_date(month(19)), 10, 5.0)
    ]


def test_month_with_only_nulls_is_reported_missing(spark, folder_of):
    values = {0: 1.0, 1: 1.0, 2: None, 4: 1.0}
    rows = [make_observation("fx", month(n), value) for n, value in values.items()]
    gaps_df = quality.missing_months(spark, folder_of(macro_observations=rows))
    assert to_sorted_rows(gaps_df) == [
        ("macro_observations", "fx", to_date(month(2)), to_date(month(3)), 2)
    ]
