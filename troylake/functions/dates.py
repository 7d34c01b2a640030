"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"^(?!0000)[0-9]{4}"
_MONTH_PATTERN = _YEAR_PATTERN + r"-[0-9]{2}"
_DAY_PATTERN = _MONTH_PATTERN + r"-[0-9]{2}"
_QUARTER_PATTERN = _YEAR_PATTERN + r"-Q[1-4]"
_END_ANCHOR = r"\z"


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by exactly 1."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(24, 6)").cast("double") / 3600


def within(
    date_col: Column, start: date | None = None, end: date | None = None
) -> Column:
    """Return true for non-null dates in the range. Both bounds are inclusive and optional."""
    in_range = date_col.isNotNull()
    if start is not None:
        in_range &= date_col >= F.lit(start.isoformat()).cast("date")
    if end is not None:
        in_range &= date_col <= F.lit(end.isoformat()).cast("date")
    return in_range


def strict_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``YYYY-MM-DD``, returning null for any other string."""
    return F.when(text.rlike(_DAY_PATTERN + _END_ANCHOR), text.try_cast("date"))


def local_date(text: Column) -> Column:
    """Parse the date prefix of a provider timestamp, returning null if it isn't a valid date.

    Any UTC offset is ignored, because converting ``2020-02-01 00:00:00+09:00`` to an instant would
    shift the trading day. A bare ``YYYY-MM`` is parsed as the first day of that month.
    """
    is_parseable = text.rlike(f"{_DAY_PATTERN}|{_MONTH_PATTERN}{_END_ANCHOR}")
    return F.when(is_parseable, F.substring(text, 1, 10).try_cast("date"))


def period_of_label(label: Column) -> Column:
    """Parse ``2024``, ``2024-Q3`` or ``2024-07`` as ``struct(grain, period_start)``, else null."""
    year = F.substring(label, 1, 4).try_cast("int")
    quarter = F.substring(label, 7, 1).try_cast("int")
    month = F.substring(label, 6, 2).try_cast("int")

    def build_period(grain: str, first_month: Column) -> Column:
        start = F.make_date(year, first_month, F.lit(1))
        return F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))

    return (
        F.when(label.rlike(_YEAR_PATTERN + _END_ANCHOR), build_period("year", F.lit(1)))
        .when(
            label.rlike(_QUARTER_PATTERN + _END_ANCHOR),
            build_period("quarter", quarter * 3 - 2),
        )
        .when(
            label.rlike(_MONTH_PATTERN + _END_ANCHOR) & month.between(1, 12),
            build_period("month", month),
        )
    )
