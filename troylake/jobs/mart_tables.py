"""The stored form of the marts: schemas, descriptions and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from troylake.plans import marts
from troylake.schemas import DATE, DOUBLE, INT, TEXT, build_schema
from troylake.storage.tables import KeyedTable
from troylake.storage.warehouse import Namespace


@dataclass(frozen=True)
class Mart:
    """A mart table, bucketed by instrument so that a few of them can be replaced cheaply.

    ``columns`` gives each column's type and description. ``read_off`` takes the mart's rows from
    the plan that it shares with other marts.
    """

    name: str
    description: str
    columns: dict[str, tuple[DataType, str]]
    read_off: Callable[[DataFrame], DataFrame] = lambda rows: rows
    partition_by: str | None = None
    inputs: tuple[str, ...] = ("feed_catalog", "daily_quotes", "macro_observations")

    @property
    def schema(self) -> StructType:
        return build_schema(**{name: kind for name, (kind, _) in self.columns.items()})

    def files(self, namespace: Namespace) -> KeyedTable:
        folder = namespace.place_for(self.name)
        return KeyedTable(folder, self.schema, "source_id", split_by=self.partition_by)

    def store(
        self, namespace: Namespace, rows: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        """Replace all instruments, or ``only`` some, by ``rows``; read the table back by name."""
        if only is None:
            self.files(namespace).overwrite(rows)
        else:
            self.files(namespace).replace(only, rows)
        self.publish(namespace)
        return namespace.table(self.name).select(*self.columns)

    def publish(self, namespace: Namespace) -> None:
        """Name the stored files in the catalog, with the descriptions as comments."""
        comments = {
            name: description for name, (_, description) in self.columns.items()
        }
        namespace.publish(self.name, self.files(namespace), self.description, comments)


_INSTRUMENT_COLUMN = (TEXT, "The instrument.")
_MONTH_COLUMN = (DATE, "First day of the calendar month.")
_MONTHLY_PRICE_COLUMN = (DOUBLE, "Mean close of the month, in USD per troy ounce.")
_CORRELATION_COLUMN = (
    DOUBLE,
    "Pearson's r of price and real rate over the last 12 months with both.",
)

PRICE_RATE_CORRELATION = Mart(
    "price_rate_correlation",
    "How closely each instrument has tracked the real interest rate of its market.",
    {
        "source_id": _INSTRUMENT_COLUMN,
        "month": _MONTH_COLUMN,
        "avg_price": _MONTHLY_PRICE_COLUMN,
        "avg_rate": (DOUBLE, "Mean ten-year real rate of the market, in percent."),
        "rolling_corr_12m": _CORRELATION_COLUMN,
    },
    marts.price_rate_correlation,
)
MARKET_SUMMARY = Mart(
    "market_summary",
    "Each instrument's monthly price beside the economic figures of its market.",
    {
        "source_id": _INSTRUMENT_COLUMN,
        "month": _MONTH_COLUMN,
        "avg_gold_price_usd": _MONTHLY_PRICE_COLUMN,
        "avg_gold_price_usd_ton": (DOUBLE, "The same price per metric tonne."),
        "total_gold_reserves_tonnes": (
            DOUBLE,
            "Official reserves of all holders, in tonnes.",
        ),
        "avg_fx_usd_eur": (DOUBLE, "Mean exchange rate, in USD per EUR."),
        "rolling_corr_12m": _CORRELATION_COLUMN,
        "gold_price_eur": (
            DOUBLE,
            "Mean price divided by mean rate, in EUR per troy ounce.",
        ),
    },
    marts.market_summary,
    partition_by="month",
)
VALUATION_INDEX = Mart(
    "valuation_index",
    "How supportive each month's conditions were, relative to the instrument's own history.",
    {
        "source_id": _INSTRUMENT_COLUMN,
        "month": _MONTH_COLUMN,
        "avg_gold_price_usd": _MONTHLY_PRICE_COLUMN,
        "valuation_score": (
            DOUBLE,
            "0 to 100: reserves 40, currency 30, safe-haven behaviour 30.",
        ),
    },
    marts.index_rows,
)
MARKET_DRIVERS = Mart(
    "market_drivers",
    "Each instrument's monthly price beside the quoted drivers of its market.",
    {
        "source_id": _INSTRUMENT_COLUMN,
        "market_month": (
            DATE,
            "First day of the calendar month; null for undated prices.",
        ),
        "gold_price_usd": _MONTHLY_PRICE_COLUMN,
        "total_etf_flow_usd_mn": (
            DOUBLE,
            "Sum of fund closes: an activity proxy, not a flow.",
        ),
        "avg_dxy": (DOUBLE, "Mean close of the dollar index."),
        "avg_yield_10y": (DOUBLE, "Mean ten-year yield, in percent."),
    },
    inputs=("feed_catalog", "daily_quotes"),
)
SUPPLY_VS_PRICE = Mart(
    "supply_vs_price",
    "Estimated mine output of each instrument's market beside its yearly price.",
    {
        "source_id": _INSTRUMENT_COLUMN,
        "market_year": (INT, "Calendar year."),
        "total_mining_production_tonnes": (
            DOUBLE,
            "Estimated output of all regions, in tonnes.",
        ),
        "avg_gold_price_usd": (
            DOUBLE,
            "Mean close of the year, in USD per troy ounce.",
        ),
    },
    inputs=("feed_catalog", "daily_quotes", "supply_plans"),
)
MARTS = (
    PRICE_RATE_CORRELATION,
    MARKET_SUMMARY,
    VALUATION_INDEX,
    MARKET_DRIVERS,
    SUPPLY_VS_PRICE,
)
# The marts that are read off a scored panel.
PANEL_MARTS = (PRICE_RATE_CORRELATION, MARKET_SUMMARY, VALUATION_INDEX)
