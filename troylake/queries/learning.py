"""Machine learning queries. Predictive models are saved as tables and read back for inference."""

from pyspark.sql import DataFrame, SparkSession

from troylake.learning import (
    decoupling,
    fair_value,
    index_weights,
    macro_regimes,
    next_month,
    rate_sensitivity,
)
from troylake.plans import marts, monthly, valuation
from troylake.plans.returns import monthly_prices, build_returns_and_rates
from troylake.runtime.scratch import materialize
from troylake.schemas import QUOTES
from troylake.sources.feeds import Feeds
from troylake.storage.warehouse import Warehouse


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_returns_and_rates(*Feeds(spark, data_dir).market_data)


def _store_model(name: str, model: DataFrame) -> DataFrame:
    return Warehouse.scratch(model.sparkSession).models.store(name, model)


def robust_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each instrument's sensitivity to real rates, robust to price outliers."""
    return rate_sensitivity.robust_rate_sensitivity(_load_returns(spark, data_dir))


def fair_value_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instrument's monthly price with the fair value implied by its macro drivers."""
    examples = materialize(
        fair_value.build_examples(*Feeds(spark, data_dir).market_data)
    )
    return fair_value.predict(
        examples, _store_model("fair_value_model", fair_value.fit(examples))
    )


def price_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-month price rise, for months after the training period."""
    examples = materialize(next_month.examples(_load_returns(spark, data_dir)))
    model = _store_model("price_direction_model", next_month.fit_direction(examples))
    return next_month.predict_direction(examples, model)


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's mean price with an 80% interval, for months after the training period."""
    examples = materialize(next_month.examples(_load_returns(spark, data_dir)))
    model = _store_model("price_forecast_model", next_month.fit_forecast(examples))
    return next_month.predict_price(examples, model)


def macro_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the months of all markets into four regimes by real rate, dollar index and yield."""
    catalog, quotes, observations = Feeds(spark, data_dir).market_data
    totals = monthly.prepare_market_totals(quotes, QUOTES, catalog)
    conditions = materialize(monthly.macro_conditions(catalog, totals, observations))
    model = _store_model("macro_regime_model", macro_regimes.fit(conditions))
    return macro_regimes.assign(conditions, model)


def fitted_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the index weights that best predict a higher price one year later, per market."""
    feeds = Feeds(spark, data_dir)
    scores = valuation.score_without_lookahead(marts.panel(*feeds.market_data))
    return index_weights.fitted_index_weights(
        scores, monthly_prices(feeds.catalog, feeds.quotes)
    )


def decoupling_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each instrument's hidden regimes and the months in which it decouples or recouples."""
    return decoupling.detect_decoupling(_load_returns(spark, data_dir))
