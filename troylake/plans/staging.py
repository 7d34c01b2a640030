"""The staging layer: ten views that filter raw rows by role, rename columns and convert units.

Staging never deduplicates. Models are written in Spark SQL, so that one definition serves as a
persistent catalog view, as a DataFrame and as the input to the data quality checks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.units import OUNCES_PER_RESERVE_UNIT, OUNCES_PER_TONNE
from troylake.operators.checks import stack_models
from troylake.operators.joins import lookup_join, union_all
from troylake.schemas import FEED_KINDS, QUOTES, SERIES, FeedKind

INPUT_TABLES = ("feed_catalog", QUOTES.table, SERIES.table, "supply_plans")

# Resolve an input table name to a DataFrame, or to its qualified name in the catalog.
TableReader = Callable[[str], DataFrame]
TableQualifier = Callable[[str], str]


@dataclass(frozen=True)
class RoleModel:
    """A staging model over the raw rows of one feed role.

    ``columns`` maps output names to SQL expressions over a raw row and its catalog entry.
    """

    kind: FeedKind
    role: str
    columns: Mapping[str, str]
    keeps_missing_values: bool = False

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.kind.table, "feed_catalog"

    @property
    def row_filter(self) -> str:
        return "true" if self.keeps_missing_values else f"{self.kind.value} IS NOT NULL"

    @property
    def select_list(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]

    def frame(self, read_table: TableReader) -> DataFrame:
        return self.apply(*map(read_table, self.inputs))

    def apply(
        self, raw_df: DataFrame, catalog: DataFrame, also: Sequence[str] = ()
    ) -> DataFrame:
        """Apply the model to any subset of the raw rows, passing through the ``also`` columns."""
        role_sources = catalog.where(F.col("feed_role") == self.role)
        lookup_df = role_sources.select("source_id", "market_id", "provider")
        joined_df = lookup_join(raw_df.where(self.row_filter), lookup_df, ["source_id"])
        return joined_df.selectExpr(*self.select_list, *also)

    def view(self, qualify: TableQualifier) -> str:
        return f"""
            SELECT {", ".join(self.select_list)}
            FROM {qualify(self.kind.table)} JOIN {qualify("feed_catalog")} USING (source_id)
            WHERE feed_role = '{self.role}' AND {self.row_filter}
        """


@dataclass(frozen=True)
class EstimateModel:
    """A staging model that generates estimates in place of observed data.

    Each ``{name}`` placeholder in ``statement`` refers to a table in ``inputs``.
    """

    inputs: tuple[str, ...]
    columns: tuple[str, ...]
    statement: str

    def frame(self, read_table: TableReader) -> DataFrame:
        tables = {name: read_table(name) for name in self.inputs}
        return tables[self.inputs[0]].sparkSession.sql(self.statement, **tables)

    def view(self, qualify: TableQualifier) -> str:
        return self.statement.format(**{name: qualify(name) for name in self.inputs})


_SOURCE_COLUMNS = {"source_id": "source_id", "market_id": "market_id"}


def _build_close_model(role: str, close_alias: str) -> RoleModel:
    columns = {
        **_SOURCE_COLUMNS,
        "market_date": "quote_date",
        close_alias: "close_price",
    }
    return RoleModel(QUOTES, role, columns, keeps_missing_values=True)


def _build_observation_model(role: str, **measures: str) -> RoleModel:
    source_expr = "concat(provider, ': ', source_id)"
    columns = {
        **_SOURCE_COLUMNS,
        "observation_date": "period_date",
        **measures,
        "source": source_expr,
    }
    return RoleModel(SERIES, role, columns)


# An instrument may be a futures contract used as a proxy for the spot price.
PRICES = RoleModel(
    QUOTES,
    "price",
    {
        **_SOURCE_COLUMNS,
        "price_date": "quote_date",
        "currency": "'USD'",
        "price_usd_per_oz": "close_price",
        "price_usd_per_ton": f"close_price * {OUNCES_PER_TONNE}D",
    },
)

# Volume and close are proxies for fund activity. Despite the column names, neither is a net flow.
_ETF_ACTIVITY = RoleModel(
    QUOTES,
    "etf",
    {
        "ticker": "source_id",
        "market_id": "market_id",
        "flow_date": "quote_date",
        "flow_tonnes": "CAST(volume AS DOUBLE)",
        "flow_usd_mn": "close_price",
    },
    keeps_missing_values=True,
)

# A linear projection per supply plan. Null parameters default to the world estimate: 3500 tonnes
# in 2010, rising by 20 a year until 2026.
_SUPPLY = EstimateModel(
    ("supply_plans",),
    (
        "plan_id",
        "market_id",
        "production_year",
        "region_or_country",
        "production_tonnes",
    ),
    """
    SELECT plan_id, market_id, production_year, region_or_country,
           base_tonnes + step_tonnes * (production_year - first_year) AS production_tonnes
    FROM (
        SELECT plan_id, market_id,
               coalesce(region_or_country, 'WORLD') AS region_or_country,
               coalesce(first_year, 2010) AS first_year,
               coalesce(last_year, 2026) AS last_year,
               coalesce(base_tonnes, 3500) AS base_tonnes,
               coalesce(step_tonnes, 20) AS step_tonnes
        FROM {supply_plans}
    )
    LATERAL VIEW explode(sequence(first_year, last_year)) years AS production_year
    WHERE first_year <= last_year
    """,
)

# Placeholder demand in [1100, 1200) tonnes. It is deterministic, so repeated reads and task retries
# return the same value: the instrument's hash seeds a golden-ratio low-discrepancy sequence that
# advances each quarter and covers the range evenly.
_DEMAND = EstimateModel(
    ("daily_quotes", "feed_catalog"),
    ("source_id", "quarter_date", "demand_category", "demand_tonnes"),
    """
    SELECT source_id, quarter_date, 'Total Demand' AS demand_category,
           1100 + 100 * mod(
               pmod(xxhash64(source_id), 1000003) / 1000003
               + coalesce(4 * year(quarter_date) + quarter(quarter_date), 0) * (sqrt(5) - 1) / 2,
               1
           ) AS demand_tonnes
    FROM (
        SELECT DISTINCT source_id, trunc(quote_date, 'quarter') AS quarter_date
        FROM {daily_quotes}
        WHERE close_price IS NOT NULL
    )
    JOIN {feed_catalog} USING (source_id)
    WHERE feed_role = 'price'
    """,
)
# The demand model's quarters before deduplication, which is all that its check needs.
_PRICED_QUARTERS = RoleModel(
    QUOTES, "price", {"quarter_date": "trunc(quote_date, 'quarter')"}
)

MODELS: dict[str, RoleModel | EstimateModel] = {
    "stage_prices": PRICES,
    "stage_real_rates": _build_observation_model(
        "real_rate", real_rate_10y="obs_value"
    ),
    "stage_reserves": _build_observation_model(
        "reserves",
        gold_reserves_ozt=f"obs_value * {OUNCES_PER_RESERVE_UNIT}",
        gold_reserves_tonnes=f"obs_value * {OUNCES_PER_RESERVE_UNIT} / {OUNCES_PER_TONNE}D",
    ),
    "stage_fx": _build_observation_model("fx", usd_per_eur="obs_value"),
    "stage_etf_activity": _ETF_ACTIVITY,
    "stage_dollar_index": _build_close_model("dollar_index", "dxy_close"),
    "stage_yields": _build_close_model("yield_10y", "yield_10y"),
    "stage_equity_index": _build_close_model("equity_index", "sp500_close"),
    "stage_supply_estimate": _SUPPLY,
    "stage_demand_estimate": _DEMAND,
}
MODEL_DESCRIPTIONS = {
    "stage_prices": "Instrument closes in USD per troy ounce and per metric tonne.",
    "stage_real_rates": "Ten-year real interest rates in percent. They can be negative.",
    "stage_reserves": "Official reserves per holder, in troy ounces and metric tonnes.",
    "stage_fx": "Exchange rates in USD per EUR.",
    "stage_etf_activity": "Fund volumes and closes: proxies for activity, not net flows.",
    "stage_dollar_index": "Daily closes of the dollar index.",
    "stage_yields": "Daily closes of the ten-year yield, in percent.",
    "stage_equity_index": "Daily closes of the equity index.",
    "stage_supply_estimate": "Yearly mine output along a straight line: not an observation.",
    "stage_demand_estimate": "A placeholder for quarterly demand: not an observation.",
}
COLUMN_DESCRIPTIONS = {
    "source_id": "The ticker or economic series, as the catalog names it.",
    "ticker": "The fund, as the catalog names it.",
    "source": "The provider and the id under which it serves the series.",
    "market_id": "The market whose instruments share their drivers.",
    "price_date": "Local trading day of the close; null if the provider gave none.",
    "currency": "Currency of the prices, always USD.",
    "price_usd_per_oz": "Closing price in USD per troy ounce.",
    "price_usd_per_ton": "Closing price in USD per metric tonne.",
    "observation_date": "First day of the period that the value describes.",
    "real_rate_10y": "Ten-year real interest rate in percent.",
    "gold_reserves_ozt": "The holder's official reserves in troy ounces.",
    "gold_reserves_tonnes": "The holder's official reserves in metric tonnes.",
    "usd_per_eur": "Exchange rate in US dollars per euro.",
    "flow_date": "Local trading day of the fund.",
    "flow_tonnes": "Number of fund shares traded: an activity proxy, not tonnes.",
    "flow_usd_mn": "The fund's close in USD per share: an activity proxy, not a flow.",
    "market_date": "Local trading day of the close.",
    "dxy_close": "Close of the dollar index in index points.",
    "yield_10y": "Close of the ten-year government bond yield in percent.",
    "sp500_close": "Close of the equity index in index points.",
    "plan_id": "The supply plan that the estimate follows.",
    "production_year": "Calendar year of the estimate.",
    "region_or_country": "Where the metal is mined; WORLD if the plan names no region.",
    "production_tonnes": "Estimated mine output in metric tonnes a year.",
    "quarter_date": "First day of a quarter in which the instrument has a price.",
    "demand_category": "The kind of demand, always the total.",
    "demand_tonnes": "Placeholder demand from 1,100 to 1,200 metric tonnes a quarter.",
}


def build_staging_model(model_name: str, read_table: TableReader) -> DataFrame:
    """Build the DataFrame for the named staging model."""
    return MODELS[model_name].frame(read_table)


def stack_staging_models(read_table: TableReader) -> DataFrame:
    """Union all staging models for the data quality checks, scanning each raw table once."""
    models_to_check = MODELS | {"stage_demand_estimate": _PRICED_QUARTERS}
    estimate_dfs = {}
    models_by_kind = {kind: {} for kind in FEED_KINDS}
    for name, model in models_to_check.items():
        if isinstance(model, EstimateModel):
            estimate_dfs[name] = model.frame(read_table)
        else:
            models_by_kind[model.kind][name] = model
    staged_dfs = [
        _stage_in_single_scan(read_table, kind, models)
        for kind, models in models_by_kind.items()
    ]
    return union_all([stack_models(estimate_dfs), *staged_dfs], fill_missing=True)


def _stage_in_single_scan(
    read_table: TableReader, kind: FeedKind, models: Mapping[str, RoleModel]
) -> DataFrame:
    model_labels = [
        F.when(F.col("feed_role") == model.role, name) for name, model in models.items()
    ]
    nullable_models = [
        name for name, model in models.items() if model.keeps_missing_values
    ]
    select_exprs = dict.fromkeys(
        column for model in models.values() for column in model.select_list
    )
    matching_models = F.array_compact(F.array(*model_labels)).alias("models")
    lookup_df = read_table("feed_catalog").select(
        "source_id", "market_id", "provider", matching_models
    )
    return (
        lookup_join(read_table(kind.table), lookup_df, ["source_id"])
        .withColumn("model", F.explode("models"))
        .where(F.col(kind.value).isNotNull() | F.col("model").isin(nullable_models))
        .selectExpr("model", *select_exprs)
    )
