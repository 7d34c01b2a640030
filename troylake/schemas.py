"""Input table schemas and the terminology they use.

A *source* is one ticker or one economic series. Its catalog row gives it a *role* and a *market*.
An *instrument* is a source with the role ``price``; the instruments of a market share its other
sources as *drivers*.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SUCCESS = "SUCCESS"
FAILED = "FAILED"

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


class MissingTableError(LookupError):
    """Raised when a required table is missing. The message lists the available tables."""

    def __init__(self, name: str, location: object, available: list[str]):
        table_list = ", ".join(available) or "none"
        super().__init__(
            f"Table '{name}' is missing from {location}. Tables there: {table_list}"
        )


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BAR_MEASURES = {
    "open_price": DOUBLE,
    "high_price": DOUBLE,
    "low_price": DOUBLE,
    "close_price": DOUBLE,
    "volume": LONG,
    "dividends": DOUBLE,
    "stock_splits": DOUBLE,
    "capital_gains": DOUBLE,
}
_REQUEST_FIELDS = {
    "source_id": TEXT,
    "fetched_at": TIME,
    "attempt": INT,
    "error_message": TEXT,
}

TABLE_SCHEMAS = {
    "feed_catalog": build_schema(
        source_id=TEXT, target_table=TEXT, provider=TEXT, feed_role=TEXT, market_id=LONG
    ),
    "daily_quotes": build_schema(
        source_id=TEXT, quote_date=DATE, **BAR_MEASURES, ingested_at=TIME
    ),
    "macro_observations": build_schema(
        source_id=TEXT, period_date=DATE, obs_value=DOUBLE, ingested_at=TIME
    ),
    "quote_responses": build_schema(
        **_REQUEST_FIELDS, bars=ArrayType(build_schema(date_text=TEXT, **BAR_MEASURES))
    ),
    "series_responses": build_schema(
        **_REQUEST_FIELDS,
        unit_label=TEXT,
        points=ArrayType(build_schema(date_text=TEXT, obs_value=DOUBLE, obs_flag=TEXT)),
    ),
    "ingestion_log": build_schema(
        source_id=TEXT,
        target_table=TEXT,
        last_updated=TIME,
        row_count=LONG,
        status=TEXT,
        error_message=TEXT,
    ),
    "text_quotes": build_schema(
        source_id=TEXT,
        date_text=TEXT,
        open_text=TEXT,
        high_text=TEXT,
        low_text=TEXT,
        close_text=TEXT,
        volume_text=TEXT,
    ),
    "workbooks": build_schema(
        target_table=TEXT,
        file_path=TEXT,
        market_id=LONG,
        topic=TEXT,
        sheet_name=TEXT,
        sheet_index=INT,
        file_bytes=BinaryType(),
    ),
    "supply_plans": build_schema(
        plan_id=LONG,
        market_id=LONG,
        region_or_country=TEXT,
        first_year=INT,
        last_year=INT,
        base_tonnes=DOUBLE,
        step_tonnes=DOUBLE,
    ),
}


@dataclass(frozen=True)
class FeedKind:
    """The landing table and provider response layout for one category of sources."""

    name: str
    roles: tuple[str, ...]
    table: str
    date: str
    value: str
    reply_table: str
    entries: str


QUOTES = FeedKind(
    name="quotes",
    roles=("price", "etf", "dollar_index", "yield_10y", "equity_index", "crude_oil"),
    table="daily_quotes",
    date="quote_date",
    value="close_price",
    reply_table="quote_responses",
    entries="bars",
)
SERIES = FeedKind(
    name="series",
    roles=("real_rate", "fx", "reserves"),
    table="macro_observations",
    date="period_date",
    value="obs_value",
    reply_table="series_responses",
    entries="points",
)
FEED_KINDS = (SERIES, QUOTES)
