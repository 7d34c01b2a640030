"""Helpers for parsing, cleaning and scaling numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point error, such as differences caused by summation order.
EPSILON = 1e-9
# Decimal places used before ranking or thresholding, so floating-point error can't affect results.
DECIMALS = 6
NEUTRAL_SCORE = 0.5

_DECIMAL_PATTERN = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"(?i)^({_DECIMAL_PATTERN}|nan|[+-]?inf(inity)?)\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Providers use NaN for missing values, and it propagates into sums."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < float("inf")


def strict_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or infinity as a double; otherwise return null.

    A cast alone is too lenient: it accepts ``3.2d`` and hexadecimal floats.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def safe_subtract(value: Column, other: Column) -> Column:
    """Return ``value - other`` as a double, avoiding overflow and precision loss on large integers."""
    return F.coalesce(
        F.try_subtract(value, other).cast("double"), value.cast("double") - other
    )


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is 0."""
    return F.try_divide(100 * safe_subtract(value, previous), previous)


def has_variation(min_value: Column, max_value: Column) -> Column:
    """Return whether the minimum and maximum differ by more than relative tolerance ``EPSILON``."""
    return max_value - min_value > EPSILON * F.greatest(
        F.abs(min_value), F.abs(max_value)
    )


def min_max_scale(
    value: Column, min_value: Column, max_value: Column, ignore_noise: bool = False
) -> Column:
    """Scale ``value`` to [0, 1], returning the neutral 0.5 if it is null or the range is zero."""
    scaled = F.try_divide(value - min_value, max_value - min_value)
    if ignore_noise:
        scaled = F.when(has_variation(min_value, max_value), scaled)
    return F.coalesce(scaled, F.lit(NEUTRAL_SCORE))


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls unlike ``least`` and ``greatest``."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
