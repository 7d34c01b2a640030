"""Unit conversions for metal prices and quantities."""

from pyspark.sql import Column

# Troy ounces per metric tonne, rounded to match the published figures.
OUNCES_PER_TONNE = 32150.7
# Official reserves are reported in millions of troy ounces.
OUNCES_PER_RESERVE_UNIT = 1_000_000


def per_tonne(price_per_ounce: Column) -> Column:
    """Convert a price per troy ounce to a price per metric tonne."""
    return price_per_ounce * OUNCES_PER_TONNE


def reserves_in_tonnes(million_ounces: Column) -> Column:
    """Convert reserves from millions of troy ounces to metric tonnes."""
    return million_ounces * OUNCES_PER_RESERVE_UNIT / OUNCES_PER_TONNE
