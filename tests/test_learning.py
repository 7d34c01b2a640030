"""Validate fitted models against brute-force results, synthetic data and held-out months."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.tables import to_date, month, make_quote, source
from troylake.learning import decoupling, fair_value, macro_regimes, rate_sensitivity
from troylake.learning.rate_sensitivity import fit_huber_regression, huber_loss
from troylake.plans.marts import SCORE_COMPONENTS
from troylake.plans.monthly import MACRO_DRIVERS
from troylake.plans.returns import build_returns_and_rates
from troylake.queries import learning
from troylake.queries.registry import plain_sql
from troylake.runtime.scratch import materialize
from troylake.sources.feeds import Feeds

DRIVERS = list(MACRO_DRIVERS)


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def huber_gradient(x, y, intercept, slope):
    clipped_residuals = np.clip(y - intercept - slope * x, -5, 5)
    return [clipped_residuals.sum(), clipped_residuals @ x]


def test_fair_values_match_least_squares(spark, any_folder):
    examples_pdf = run_sql(any_folder, plain_sql("fair_value_examples")).to_pandas()
    expected = []
    for source_id, group_pdf in examples_pdf.groupby("source_id"):
        design_matrix = np.column_stack([np.ones(len(group_pdf)), group_pdf[DRIVERS]])
        fitted = (
            design_matrix
            @ np.linalg.lstsq(design_matrix, group_pdf.avg_price, rcond=1e-12)[0]
        )
        expected += [
            (
                source_id,
                month_start,
                price,
                fair,
                100 * (price - fair) / fair if fair > 0.01 else None,
            )
            for month_start, price, fair in zip(
                group_pdf.month, group_pdf.avg_price, fitted
            )
        ]
    assert expected
    assert_same_rows(learning.fair_value_regression(spark, any_folder), expected)


def test_fit_handles_constant_and_collinear_drivers(spark):
    rows = [
        ("AU", to_date(month(n)), 5.0 + 3 * n, float(n), 100.0 - 2 * n, 0.1)
        for n in range(24)
    ]
    examples_df = spark.createDataFrame(
        rows, ["source_id", "month", "avg_price", *DRIVERS]
    )
    predictions_df = fair_value.predict(examples_df, fair_value.fit(examples_df))
    assert_same_rows(predictions_df, [(*row[:3], row[2], 0.0) for row in rows])


def test_rate_sensitivities_minimize_huber_loss(spark, any_folder):
    returns_pdf = run_sql(any_folder, plain_sql("monthly_returns")).to_pandas()
    source_groups = returns_pdf.dropna(subset=["return_1m", "rate_change"]).groupby(
        "source_id"
    )
    histories = {source_id: pdf for source_id, pdf in source_groups if len(pdf) >= 24}
    fits = learning.robust_rate_sensitivity(spark, any_folder).collect()
    assert {fit.source_id for fit in fits} == set(histories)
    for source_id, month_count, intercept, slope, loss in fits:
        x = histories[source_id].rate_change.to_numpy()
        y = 100 * histories[source_id].return_1m.to_numpy()
        assert month_count == len(x)
        assert loss == pytest.approx(huber_loss(y - intercept - slope * x, 5))
        assert huber_gradient(x, y, intercept, slope) == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.parametrize("scatter", [0.0, 1.0, 1e4])
def test_huber_regression_converges_with_heavy_tailed_noise(scatter):
    rng = np.random.default_rng(4)
    for _ in range(50):
        x = rng.normal(size=24) * rng.choice([0, 1], 24)
        y = 2 - 3 * x + scatter * rng.standard_cauchy(24)
        assert huber_gradient(
            x, y, *fit_huber_regression(x, y, 5)[:2]
        ) == pytest.approx([0, 0], abs=1e-4)


def test_fitted_weights_are_no_worse_than_grid_search(spark, any_folder):
    examples_pdf = run_sql(any_folder, plain_sql("index_weight_examples")).to_pandas()
    examples_by_market = dict(list(examples_pdf.groupby("market_id")))
    weight_grid = [
        (a, b, 50 - a - b) for a, b in product(range(51), repeat=2) if a + b <= 50
    ]
    fits = learning.fitted_index_weights(spark, any_folder).collect()
    assert {fit.market_id for fit in fits} == set(examples_by_market)

    def objective(pdf, weights):
        weights = np.atleast_2d(weights)
        errors = (
            weights @ pdf[list(SCORE_COMPONENTS)].to_numpy().T - pdf.label.to_numpy()
        )
        penalties = (weights - [0.4, 0.3, 0.3]) ** 2
        return ((errors**2).mean(axis=1) + 0.01 * penalties.sum(axis=1)).min()

    for market_id, example_count, *weights, fitted_loss, default_loss in fits:
        market_pdf = examples_by_market[market_id]
        assert example_count == len(market_pdf)
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert fitted_loss == pytest.approx(objective(market_pdf, weights))
        assert default_loss == pytest.approx(objective(market_pdf, [0.4, 0.3, 0.3]))
        assert fitted_loss <= objective(market_pdf, np.array(weight_grid) / 50) + 1e-12


def test_direction_classifier_auc_on_held_out_months(spark, sample_data):
    predictions_pdf = to_pandas_df(
        learning.price_direction_classifier(spark, str(sample_data / "sf0.1"))
    )
    assert predictions_pdf.month.min() == to_date("2023-12-01")
    assert predictions_pdf.up_probability.between(0, 1).all()
    labelled_pdf = predictions_pdf.dropna()
    is_positive = labelled_pdf.went_up.astype(bool)
    mean_rank = labelled_pdf.up_probability.rank()[is_positive].mean()
    auc = (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum()
    assert auc > 0.7


def test_forecast_beats_naive_baseline_on_held_out_months(spark, sample_data):
    pdf = to_pandas_df(learning.price_forecast(spark, str(sample_data / "sf0.1")))
    assert (pdf.lower_price > 0).all()
    assert pdf.forecast_price.between(pdf.lower_price, pdf.upper_price).all()
    pdf = pdf.dropna()
    model_error, naive_error = (
        (pdf[c] / pdf.next_price - 1).abs() for c in ("forecast_price", "avg_price")
    )
    assert model_error.median() < 0.95 * naive_error.median()
    assert 0.75 < pdf.next_price.between(pdf.lower_price, pdf.upper_price).mean() < 0.85


def test_labels_come_from_next_calendar_month(spark, messy_folder):
    direction_df = learning.price_direction_classifier(spark, messy_folder)
    forecast_df = learning.price_forecast(spark, messy_folder)
    joined_df = direction_df.join(forecast_df, ["source_id", "month"], "full")
    labels_df = joined_df.select(
        "source_id", "month", "went_up", "avg_price", "next_price"
    )
    assert_same_rows(labels_df, run_sql(messy_folder, plain_sql("next_month_outcomes")))


@pytest.mark.parametrize(
    "query", [learning.price_direction_classifier, learning.price_forecast]
)
def test_future_prices_do_not_leak_into_predictions(spark, folder_of, query):
    rng = random.Random(5)
    past_quotes = [make_quote("AU", month(n), rng.uniform(90, 110)) for n in range(48)]

    def predict_december(*future_quotes):
        folder = folder_of(
            feed_catalog=[source("AU")], daily_quotes=[*past_quotes, *future_quotes]
        )
        predictions_df = query(spark, folder).drop("went_up", "next_price")
        return to_sorted_rows(predictions_df.where("year(month) = 2023"))

    assert (
        predict_december()
        == predict_december(
            make_quote("AU", month(48), 500.0), make_quote("AU", month(49), 5.0)
        )
        != []
    )


@pytest.mark.parametrize(("first_month", "probability"), [(47, 0.5), (40, 1.0)])
def test_handles_empty_or_single_class_training_set(
    spark, folder_of, first_month, probability
):
    quotes = [make_quote("AU", month(n), float(n)) for n in range(first_month, 52)]
    folder = folder_of(feed_catalog=[source("AU")], daily_quotes=quotes)
    direction_df = learning.price_direction_classifier(spark, folder)
    assert {row.up_probability for row in direction_df.collect()} == {probability}
    unchanged_expr = "avg_price = forecast_price AND avg_price = lower_price AND avg_price = upper_price"
    forecast_df = learning.price_forecast(spark, folder).selectExpr(unchanged_expr)
    assert {row[0] for row in forecast_df.collect()} == {probability == 0.5}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_macro_regime_clusters_are_compact_and_converged(spark, sample_data, scale):
    pdf = to_pandas_df(learning.macro_regime_clusters(spark, str(sample_data / scale)))
    standardized = (pdf[DRIVERS] - pdf[DRIVERS].mean()) / pdf[DRIVERS].std(ddof=0)
    centroids = standardized.groupby(pdf.regime).mean()
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        pdf.squared_distance, distances[pdf.index, pdf.regime], atol=1e-8
    )
    assert (distances.argmin(axis=1) == pdf.regime).mean() >= 0.99
    assert pdf.squared_distance.mean() <= 1.6
    assert pdf.regime.value_counts(normalize=True).min() > 0.01


def test_macro_regimes_do_not_depend_on_partitioning(spark, strained, messy_folder):
    results = [
        learning.macro_regime_clusters(session, messy_folder)
        for session in (spark, strained)
    ]
    assert_same_rows(*results)
    conditions_df = results[0].drop("regime", "squared_distance")
    assert_same_rows(
        conditions_df, run_sql(messy_folder, plain_sql("macro_conditions"))
    )


@pytest.mark.parametrize(
    "rates", [[1.0], [1.0, 2.0, 2.0], [0.0, 1e-4, 2e-4, 100.0, 100.0]]
)
def test_small_input_gets_one_regime_per_distinct_point(spark, rates):
    conditions_df = spark.createDataFrame(
        [(rate, 100.0, 2.0) for rate in rates], DRIVERS
    )
    rows = macro_regimes.assign(
        conditions_df, macro_regimes.fit(conditions_df)
    ).collect()
    assert len({row.regime for row in rows}) == len(set(rates))
    assert max(row.squared_distance for row in rows) < 1e-12


def test_detects_change_points_of_synthetic_decoupling(spark):
    rng = random.Random(6)
    rows = []
    for n in range(180):
        rate_change = rng.gauss(0, 0.3)
        mean_return = 0 if 60 <= n < 120 else -0.1 * rate_change
        rows.append(
            ("breaks", to_date(month(n)), rate_change, rng.gauss(mean_return, 0.005))
        )
        rows.append(
            ("never coupled", to_date(month(n)), rate_change, 0.1 * rate_change)
        )
    returns_df = spark.createDataFrame(
        rows, ["source_id", "month", "rate_change", "return_1m"]
    )
    regimes_pdf = to_pandas_df(decoupling.detect_decoupling(returns_df)).sort_values(
        "month"
    )

    events_pdf = regimes_pdf.dropna(subset="event")
    assert list(events_pdf.event) == ["decouples", "recouples"]
    assert all(
        abs((event_month - to_date(month(n))).days) < 100
        for event_month, n in zip(events_pdf.month, (60, 120))
    )
    assert list(events_pdf.rate_beta) == pytest.approx([-10, -10], abs=1)
    assert set(regimes_pdf[regimes_pdf.source_id == "never coupled"].regime) == {
        "decoupled"
    }


def test_decoupling_handles_short_histories_and_constant_rates(spark):
    changes = [0.1 * (n % 4 - 1.5) for n in range(10)]
    rows = [
        ("ten months", to_date(month(n)), x, n % 3 / 1000 - x / 10)
        for n, x in enumerate(changes)
    ]
    rows += [("pegged", to_date(month(n)), 0.0, x) for n, x in enumerate(changes)]
    rows += [("one month", to_date(month(0)), 0.3, 0.1)]
    returns_df = spark.createDataFrame(
        rows, ["source_id", "month", "rate_change", "return_1m"]
    )
    regimes_df = decoupling.detect_decoupling(returns_df).withColumn(
        "rate_beta", F.round("rate_beta")
    )
    assert_same_rows(
        regimes_df.groupBy("source_id", "regime", "rate_beta", "month_count").count(),
        [
            ("ten months", "coupled", -10.0, 10, 10),
            ("pegged", "decoupled", None, 10, 10),
            ("one month", "decoupled", None, 1, 1),
        ],
    )


def test_labels_cover_all_valid_months_and_are_stable_at_tighter_tolerance(
    spark, any_folder
):
    returns_df = materialize(
        build_returns_and_rates(*Feeds(spark, any_folder).market_data)
    )
    label_columns = ["source_id", "month", "regime", "event"]
    default_rows, tight_tolerance_rows = (
        to_sorted_rows(
            decoupling.detect_decoupling(returns_df, tolerance).select(label_columns)
        )
        for tolerance in (decoupling.TOLERANCE, decoupling.TOLERANCE / 100)
    )
    assert default_rows == tight_tolerance_rows
    assert (
        len(default_rows)
        == returns_df.dropna(subset=["rate_change", "return_1m"]).count()
    )


def test_fit_raises_if_not_converged_within_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(rate_sensitivity, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_huber_regression(np.arange(9.0), np.arange(9.0) ** 3, 5)
    monkeypatch.setattr(macro_regimes, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        macro_regimes.fit(
            spark.createDataFrame([(n * 1.0, 1.0, 1.0) for n in range(50)], DRIVERS)
        )


def test_early_residuals_still_widen_forecast_interval(spark, folder_of):
    def get_interval_width(early_spike):
        closes = [100 + early_spike * (n % 3 == 0) * (n < 20) for n in range(49)]
        quotes = [
            make_quote("AU", month(n), float(close)) for n, close in enumerate(closes)
        ]
        folder = folder_of(feed_catalog=[source("AU")], daily_quotes=quotes)
        row = learning.price_forecast(spark, folder).first()
        return row.upper_price - row.lower_price

    assert get_interval_width(0) == 0 and get_interval_width(30) > 5
