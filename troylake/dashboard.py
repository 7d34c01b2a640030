"""Market dashboard queries, served from a previously built warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.jobs.build import register_models
from troylake.operators.joins import union_all
from troylake.plans import lineage, serving
from troylake.runtime.scratch import Scratch
from troylake.schemas import QUOTES
from troylake.sources.feeds import Feeds
from troylake.storage.audit import AuditLog
from troylake.storage.warehouse import Warehouse

_MONTHLY_METRICS = (
    "avg_gold_price_usd",
    "total_gold_reserves_tonnes",
    "rolling_corr_12m",
    "avg_rate",
    "valuation_score",
    "total_etf_flow_usd_mn",
    "avg_dxy",
    "yearly_price_usd",
    "latest_score",
)


class Dashboard:
    """Dashboard data with one public method per panel, defined in display order.

    If ``instrument`` is set, the market panels are filtered to it and the predicate is pushed down
    to the scans. Reading a model that hasn't been built raises ``MissingTableError``. Intermediate
    results are materialized in ``scratch``, which the caller can close once the panel is shown.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Feeds,
        instrument: str | None = None,
        scratch: Scratch | None = None,
    ):
        register_models(warehouse, feeds)
        self._warehouse = warehouse
        self._scratch = scratch
        self._shown = (
            F.lit(True) if instrument is None else F.col("source_id") == instrument
        )

    def kpis(self) -> DataFrame:
        """Return the latest price, price change, correlation, score and reserves."""
        # Each metric is selected independently, so the two marts need no join on month.
        mart_dfs = map(self._model, ("market_summary", "valuation_index"))
        metrics_df = union_all(mart_dfs, fill_missing=True)
        return serving.kpi_snapshot(*self._quotes(), metrics_df).orderBy("source_id")

    def date_bounds(self) -> DataFrame:
        """Return the earliest and latest selectable dates."""
        return serving.price_date_bounds(*self._quotes()).orderBy("source_id")

    def daily_prices(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the daily prices for a date range, newest first."""
        prices_df = serving.period_daily_prices(*self._quotes(), start, end)
        return prices_df.orderBy("source_id", "date_rank")

    def price_chart(self) -> DataFrame:
        """Return the full price history downsampled to at most 100 points."""
        points_df = serving.downsample_prices(*self._quotes(), scratch=self._scratch)
        return points_df.orderBy("source_id", "bucket_no")

    def overview(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return the monthly summary and valuation score for a date range."""
        overview_df = serving.period_overview(
            *self._quotes(), self._scored_summary(), start, end
        )
        return overview_df.orderBy("source_id", "month")

    def monthly_figures(self) -> DataFrame:
        """Join the main metrics of all five marts and the latest valuation score."""
        month_keys = ["source_id", "month"]
        year_keys = ["source_id", "market_year"]
        drivers_df = self._model("market_drivers").withColumnRenamed(
            "market_month", "month"
        )
        yearly_price = F.col("avg_gold_price_usd").alias("yearly_price_usd")
        return (
            self._scored_summary()
            .withColumn("market_year", F.year("month"))
            .join(
                self._model("price_rate_correlation").select(*month_keys, "avg_rate"),
                month_keys,
                "left",
            )
            .join(drivers_df, month_keys, "left")
            .join(
                self._model("supply_vs_price").select(*year_keys, yearly_price),
                year_keys,
                "left",
            )
            .join(self.kpis().select("source_id", "latest_score"), "source_id", "left")
            .select(*month_keys, *_MONTHLY_METRICS)
            .orderBy(month_keys)
        )

    def drivers(self) -> DataFrame:
        """Return the chart series for fund activity and the dollar index."""
        points_df = serving.driver_series(self._model("market_drivers"))
        return points_df.orderBy("source_id", "driver", "market_month")

    def supply(self) -> DataFrame:
        """Return yearly mine production alongside the price."""
        return self._model("supply_vs_price").orderBy("source_id", "market_year")

    def history(self) -> DataFrame:
        """Return the audit log, newest first."""
        return lineage.history(AuditLog(self._warehouse.landing).read()).orderBy(
            "history_rank"
        )

    def health(self) -> DataFrame:
        """Return the total failed job count, then the counts per source in descending order."""
        counts_df = lineage.health(AuditLog(self._warehouse.landing).read())
        return counts_df.orderBy(F.desc("failed_jobs"), "source_id")

    def _model(self, name: str) -> DataFrame:
        return self._warehouse.models.table(name).where(self._shown)

    def _scored_summary(self) -> DataFrame:
        return serving.build_scored_summary(
            self._model("market_summary"), self._model("valuation_index")
        )

    def _quotes(self) -> list[DataFrame]:
        landing = self._warehouse.landing
        return [
            landing.table(name).where(self._shown)
            for name in ("feed_catalog", QUOTES.table)
        ]
