"""Test that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import to_sorted_rows, run_sql
from troylake.plans.quotes import PRICE_QUANTILES
from troylake.queries import series
from troylake.queries.registry import plain_sql


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, any_folder):
    prices_by_source = dict(
        to_sorted_rows(run_sql(any_folder, plain_sql("sorted_prices")))
    )
    estimates = series.approx_price_quantiles(spark, any_folder).collect()
    assert sorted(row.source_id for row in estimates) == sorted(prices_by_source)
    for source_id, count, *quantiles in estimates:
        prices = prices_by_source[source_id]
        tolerance = 0.001 * count + 1
        assert count == len(prices) and quantiles == sorted(quantiles)
        for price, probability in zip(quantiles, PRICE_QUANTILES.values(), strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_coverage_is_within_five_percent(spark, any_folder):
    estimates = to_sorted_rows(series.approx_feed_coverage(spark, any_folder))
    exact_counts = to_sorted_rows(run_sql(any_folder, plain_sql("exact_feed_coverage")))
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)
