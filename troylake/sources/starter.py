"""Seed a feed directory with gold and its drivers from two public providers."""

from pyspark.sql import SparkSession

from troylake.schemas import TABLE_SCHEMAS
from troylake.sources.feeds import Feeds

_DEFAULT_MARKET_ID = 1

# Each entry is (source_id, target_table, provider, feed_role).
GOLD_SOURCES = (
    ("IMF/IFS/M.W00.RAFAGOLDV_OZT", "gold_reserves_api", "DBnomics", "reserves"),
    ("FED/H15/RIFLGFCY10_XII_N.M", "real_interest_rates_api", "DBnomics", "real_rate"),
    ("ECB/EXR/M.USD.EUR.SP00.A", "fx_usd_eur_api", "DBnomics", "fx"),
    ("GC=F", "gold_prices_api", "Yahoo Finance", "price"),
    ("DX-Y.NYB", "dxy", "Yahoo Finance", "dollar_index"),
    ("^GSPC", "sp500", "Yahoo Finance", "equity_index"),
    ("^TNX", "yield_10y", "Yahoo Finance", "yield_10y"),
    ("CL=F", "crude_oil", "Yahoo Finance", "crude_oil"),
    ("GLD", "etf_flows_proxy", "Yahoo Finance", "etf"),
)


def write_starter_feeds(spark: SparkSession, path: str) -> Feeds:
    """Write the catalog of ``GOLD_SOURCES`` and one supply plan that uses all the defaults.

    Raises ``FileExistsError`` if either table already exists in the directory.
    """
    feeds = Feeds(spark, path)
    tables = {
        "feed_catalog": [(*source, _DEFAULT_MARKET_ID) for source in GOLD_SOURCES],
        "supply_plans": [{"plan_id": 1, "market_id": _DEFAULT_MARKET_ID}],
    }
    if existing_tables := sorted(set(tables).intersection(feeds.names())):
        raise FileExistsError(f"{path} already holds {' and '.join(existing_tables)}")
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(
            str(feeds.place_for(name))
        )
    return feeds
