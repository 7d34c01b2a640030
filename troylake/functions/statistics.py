"""Aggregate functions that do not raise on a constant series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation over a group in which ``x`` and ``y`` are both non-null.

    Central moments stay accurate on nearly constant data, where raw sums suffer catastrophic
    cancellation. Zero variance returns null, whereas the built-in ``corr`` raises under ANSI mode.
    """
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def value_range(value: Column | str) -> Column:
    """Return the group's maximum minus its minimum."""
    return F.max(value) - F.min(value)
