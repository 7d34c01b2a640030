"""Cast DataFrames to text for landing, and parse landed text into typed columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from troylake.functions.dates import local_date, strict_date
from troylake.functions.numbers import nan_to_null, strict_double
from troylake.schemas import DATE, DOUBLE, QUOTES, SERIES, FeedKind
from troylake.sources.replies import (
    REQUEST_KEY,
    get_latest_successful_fetches,
    explode_response_entries,
)

# Feed roles whose quotes are landed by the text loader.
TEXT_QUOTE_ROLES = ("dollar_index", "equity_index", "yield_10y", "crude_oil")

# Maps each bar field to its text column.
QUOTE_TEXT_COLUMNS = {
    "quote_date": "date_text",
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "close_price": "close_text",
    "volume": "volume_text",
    "dividends": "dividends_text",
    "stock_splits": "stock_splits_text",
    "capital_gains": "capital_gains_text",
}

# Maps each text column of a landed quote to its target name and type.
QUOTE_TYPES = {
    "date_text": ("quote_date", DATE),
    "open_text": ("open_price", DOUBLE),
    "high_text": ("high_price", DOUBLE),
    "low_text": ("low_price", DOUBLE),
    "close_text": ("close_price", DOUBLE),
    "volume_text": ("volume", DOUBLE),
}
_STRICT_PARSERS = {DATE: strict_date, DOUBLE: strict_double}


class MalformedValueError(ValueError):
    """Raised in strict mode when a text value can't be parsed as its declared type."""


class ConformResult(NamedTuple):
    """Accepted rows cast to their types, and rejected raw rows with their ``malformed_columns``."""

    accepted: DataFrame
    rejected: DataFrame


def cast_to_text(
    df: DataFrame, aliases: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to strings under their ``aliases``. Null and NaN become null, never ``'nan'``."""

    def to_string(name: str) -> Column:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_float = isinstance(df.schema[name].dataType, DoubleType | FloatType)
        return (nan_to_null(column) if is_float else column).cast("string")

    return df.select(
        *keep, *(to_string(name).alias(alias) for name, alias in aliases.items())
    )


def cast_to_positional_text(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then all others as strings named ``col_0`` to ``col_N``."""
    value_cols = [name for name in df.columns if name not in keep]
    return cast_to_text(
        df, {name: f"col_{i}" for i, name in enumerate(value_cols)}, keep
    )


def filter_text_sources(catalog: DataFrame, kind: FeedKind) -> DataFrame:
    """Filter the catalog to sources landed as text: all series, and quotes in ``TEXT_QUOTE_ROLES``."""
    return (
        catalog.where(F.col("feed_role").isin(*TEXT_QUOTE_ROLES))
        if kind is QUOTES
        else catalog
    )


def build_series_text(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each source's latest successful series response in full, as positional text columns.

    The source ID comes first, followed by the response-level columns and then every point field.
    """
    keep = ["target_table", "row_no"]
    excluded_cols = (*REQUEST_KEY, "error_message", SERIES.entries)
    label_cols = [name for name in responses.columns if name not in excluded_cols]
    fields = responses.schema[SERIES.entries].dataType.elementType.names
    entries = explode_response_entries(
        responses, get_latest_successful_fetches(outcomes), SERIES
    )
    return cast_to_positional_text(
        entries.select(*keep, "source_id", *label_cols, *fields), keep
    )


def build_quote_text(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each source's latest successful quote response as text, with ``YYYY-MM-DD`` dates."""
    entries = explode_response_entries(
        responses, get_latest_successful_fetches(outcomes), QUOTES
    )
    quotes = entries.withColumn("quote_date", local_date(F.col("date_text")))
    return cast_to_text(
        quotes, QUOTE_TEXT_COLUMNS, keep=["target_table", "source_id", "row_no"]
    )


def conform_types(
    df: DataFrame, types: Mapping[str, tuple[str, DataType]], strict: bool = False
) -> ConformResult:
    """Trim, rename and cast text columns to dates or doubles, preserving nulls.

    A malformed value rejects its entire row, so that it can't be mistaken for a missing value. With
    ``strict``, it raises ``MalformedValueError`` instead.
    """
    is_malformed = {
        name: F.col(name).isNotNull() & _STRICT_PARSERS[dtype](F.trim(name)).isNull()
        for name, (_, dtype) in types.items()
    }
    any_malformed = F.greatest(F.lit(False), *is_malformed.values())

    malformed_cols = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in is_malformed.items()))
    )
    rejected = df.where(any_malformed).withColumn("malformed_columns", malformed_cols)
    if strict and (bad_row := rejected.first()) is not None:
        raise MalformedValueError(
            f"Malformed {', '.join(bad_row.malformed_columns)} in {bad_row}"
        )

    typed_cols = {
        name: F.trim(name).try_cast(dtype).alias(alias)
        for name, (alias, dtype) in types.items()
    }
    accepted = df.where(~any_malformed).select(
        *(typed_cols.get(name, name) for name in df.columns)
    )
    return ConformResult(accepted, rejected)
