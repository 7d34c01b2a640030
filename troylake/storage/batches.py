"""Append-only tables with one partition per batch."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from troylake.runtime.files import Location
from troylake.storage.tables import create_empty_df


class BatchPartitionedTable:
    """A table partitioned by ``batch_col``, whose values are numbers or path-safe strings."""

    def __init__(self, location: Location, schema: StructType, batch_col: str):
        self.location = location
        self.schema = schema
        self.partition_by = [batch_col]
        self._prefix = f"{batch_col}="

    def batches(self) -> list[str]:
        names = self.location.names()
        return [
            name.removeprefix(self._prefix)
            for name in names
            if name.startswith(self._prefix)
        ]

    def partitions(self) -> dict[tuple[str, ...], Location]:
        return {(batch_id,): self._folder(batch_id) for batch_id in self.batches()}

    def read(self, only: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or ``only`` the given batches without listing the other partitions."""
        spark = self.location.spark
        locations = [self.location] if only is None else map(self._folder, only)
        paths = [str(location) for location in locations if location.exists()]
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", str(self.location))
        return reader.parquet(*paths).select(*self.schema.names)

    def add(self, batch_id: object, df: DataFrame) -> None:
        """Add a new batch atomically by writing to a hidden staging directory and renaming it."""
        staging_dir = self.location / f"_draft-{uuid.uuid4().hex}"
        self._stored_columns(df).write.parquet(str(staging_dir))
        staging_dir.move_to(self._folder(batch_id))

    def put(self, batch_id: object, df: DataFrame) -> None:
        """Write a micro-batch idempotently. A replayed batch overwrites its partition."""
        if self._folder(batch_id).exists():
            self._stored_columns(df).write.mode("overwrite").parquet(
                str(self._folder(batch_id))
            )
        else:
            self.add(batch_id, df)

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        return df.to(
            StructType([f for f in self.schema if f.name not in self.partition_by])
        )

    def _folder(self, batch_id: object) -> Location:
        return self.location / f"{self._prefix}{batch_id}"
