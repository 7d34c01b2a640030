"""Read input tables by name using their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from troylake.runtime.files import Location
from troylake.schemas import QUOTES, SERIES, TABLE_SCHEMAS, FeedKind, MissingTableError

_SUFFIX = ".parquet"


class Feeds:
    """A directory in which each table is a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, str(path))

    def place_for(self, name: str) -> Location:
        """Return a table's expected location without checking that it exists."""
        return self.folder / (name + _SUFFIX)

    def location(self, name: str) -> Location:
        """Return a table's location, or raise ``MissingTableError`` if it doesn't exist."""
        location = self.place_for(name)
        if not location.exists():
            raise MissingTableError(name, self.folder, self.names())
        return location

    def names(self) -> list[str]:
        """List the table names in the directory."""
        entries = self.folder.names()
        return [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            str(self.location(name))
        )

    def read_if_present(self, name: str) -> DataFrame | None:
        return self.read(name) if self.place_for(name).exists() else None

    def view(self, name: str) -> DataFrame:
        """Register a table as a temporary view of the same name, for use in SQL, and return it."""
        self.read(name).createOrReplaceTempView(name)
        return self.spark.table(name)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("feed_catalog")

    @cached_property
    def quotes(self) -> DataFrame:
        return self.read("daily_quotes")

    @cached_property
    def observations(self) -> DataFrame:
        return self.read("macro_observations")

    @cached_property
    def log(self) -> DataFrame:
        return self.read("ingestion_log")

    @property
    def market_data(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The catalog, quotes and observations, in the argument order that query plans expect."""
        return self.catalog, self.quotes, self.observations

    @property
    def landed(self) -> dict[FeedKind, DataFrame]:
        return {QUOTES: self.quotes, SERIES: self.observations}
