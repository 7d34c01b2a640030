"""The warehouse directory layout and the catalog namespaces where its tables are registered."""

import hashlib
import re
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from troylake.runtime.files import Location
from troylake.runtime.scratch import Scratch
from troylake.schemas import LONG, MissingTableError
from troylake.storage.batches import BatchPartitionedTable
from troylake.storage.tables import BUCKET_COLUMN, KeyedTable, replace_table

_CATALOG_LOCK = threading.RLock()
# Table property that marks a table as created by troylake and stores a digest of its DDL.
_DEFINITION_PROPERTY = "troylake.definition"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_comment_clause(text: str | None) -> str:
    return f" COMMENT {_quote_sql_string(text)}" if text else ""


def _format_columns_ddl(
    fields: Iterable[StructField], descriptions: Mapping[str, str] | None = None
) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        + _format_comment_clause((descriptions or {}).get(field.name))
        for field in fields
    )


def _compute_digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


class Namespace:
    """A catalog database of views and external tables.

    The files are the source of truth and the catalog only references them, so a warehouse behaves
    the same with a shared metastore or a session-local catalog.
    """

    def __init__(self, name: str, folder: Location):
        self.name = name
        self.folder = folder
        self.spark = folder.spark
        self._created = False

    def qualified(self, table: str) -> str:
        return f"{self.name}.{table}"

    def has(self, table: str) -> bool:
        return self._exists() and self.spark.catalog.tableExists(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        """Read a table or view by name, or raise ``MissingTableError`` if it doesn't exist."""
        if not self.has(table):
            available = (
                self.spark.catalog.listTables(self.name) if self._exists() else []
            )
            raise MissingTableError(
                table, self.name, [t.name for t in available if not t.isTemporary]
            )
        return self.spark.table(self.qualified(table)).drop(BUCKET_COLUMN)

    def place_for(self, table: str) -> Location:
        """Return the write location for ``table``; raise if a non-troylake table has that name."""
        with _CATALOG_LOCK:
            self._definition_of(table)
        return self.folder / table

    def publish_view(
        self,
        view: str,
        query: str,
        description: str,
        column_descriptions: Mapping[str, str],
    ) -> None:
        """Create or replace a view. ``column_descriptions`` must list every column, in order."""
        columns = ", ".join(
            name + _format_comment_clause(text)
            for name, text in column_descriptions.items()
        )
        view_spec = (
            f"{self.qualified(view)} ({columns}){_format_comment_clause(description)}"
        )
        with _CATALOG_LOCK:
            self._create()
            self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def register(self, table: str, location: Location, schema: StructType) -> None:
        """Register a Parquet directory as a table, atomically if the schema is unchanged."""
        name = self.qualified(table)
        quoted_path = _quote_sql_string(location.absolute())
        ddl = f"({_format_columns_ddl(schema)}) USING parquet"
        with _CATALOG_LOCK:
            self._create()
            if self._definition_of(table) == _compute_digest(ddl):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted_path}")
                self.spark.catalog.refreshTable(name)
            else:
                self._define(
                    table, f"{ddl} LOCATION {quoted_path}", _compute_digest(ddl)
                )

    def publish(
        self,
        table: str,
        dataset: KeyedTable | BatchPartitionedTable,
        description: str = "",
        column_descriptions: Mapping[str, str] | None = None,
    ) -> None:
        """Register ``dataset`` as a catalog table containing only its current partitions."""
        extra_fields = [
            StructField(n, LONG)
            for n in dataset.partition_by
            if n not in dataset.schema.names
        ]
        root = str(dataset.location).rstrip("/")
        absolute_root = dataset.location.absolute()
        ddl = (
            f"({_format_columns_ddl([*dataset.schema, *extra_fields], column_descriptions)}) USING parquet "
            f"PARTITIONED BY ({', '.join(dataset.partition_by)}){_format_comment_clause(description)} "
            f"LOCATION {_quote_sql_string(absolute_root)}"
        )
        with _CATALOG_LOCK:
            self._create()
            partition_specs = [
                f"PARTITION ({', '.join(map('{} = {!r}'.format, dataset.partition_by, values))}) "
                f"LOCATION {_quote_sql_string(absolute_root + str(path).removeprefix(root))}"
                for values, path in dataset.partitions().items()
            ]
            digest = _compute_digest(ddl, *partition_specs)
            if self._definition_of(table) == digest:
                self.spark.catalog.refreshTable(self.qualified(table))
            else:
                self._define(table, ddl, digest, partition_specs)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``df`` and read it back."""
        self.register(table, replace_table(df, self.place_for(table)), df.schema)
        return self.table(table)

    def _define(
        self, table: str, ddl: str, digest: str, partition_specs: Sequence[str] = ()
    ) -> None:
        """Build a staging table and swap it in, so readers never see a partial partition list."""
        name = self.qualified(table)
        sql = self.spark.sql
        suffix = uuid.uuid4().hex
        staging_table = f"{name}_draft_{suffix}"
        backup_table = f"{name}_former_{suffix}"
        sql(
            f"CREATE TABLE {staging_table} {ddl} TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
        )
        with ExitStack() as rollback:
            rollback.callback(sql, f"DROP TABLE {staging_table}")
            if partition_specs:
                sql(f"ALTER TABLE {staging_table} ADD {' '.join(partition_specs)}")
            if table_existed := self.has(table):
                sql(f"ALTER TABLE {name} RENAME TO {backup_table}")
                rollback.callback(sql, f"ALTER TABLE {backup_table} RENAME TO {name}")
            sql(f"ALTER TABLE {staging_table} RENAME TO {name}")
            rollback.pop_all()
        if table_existed:
            sql(f"DROP TABLE {backup_table}")

    def _definition_of(self, table: str) -> str | None:
        if not self.has(table):
            return None
        name = self.qualified(table)
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if _DEFINITION_PROPERTY not in properties:
            raise ValueError(
                f"{name} is taken by something this warehouse didn't create"
            )
        return properties[_DEFINITION_PROPERTY]

    def _exists(self) -> bool:
        """Return whether the database exists; raise if it points to a different location."""
        catalog = self.spark.catalog
        if not self._created and catalog.databaseExists(self.name):
            db_location = Location(
                self.spark, unquote(catalog.getDatabase(self.name).locationUri)
            )
            if db_location.absolute() != self.folder.absolute():
                raise ValueError(
                    f"{self.name} belongs to {db_location}; choose another name"
                )
            self._created = True
        return self._created

    def _create(self) -> None:
        if not self._exists():
            location = _quote_sql_string(self.folder.absolute())
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}"
            )
            self._created = True


class Warehouse:
    """The namespaces for all job output, under a single root directory.

    ``landing`` holds the typed snapshots and the audit log, ``loaded`` the copies of snapshots
    that are kept in a separate lake, ``raw`` the text tables of the standalone loaders, and
    ``models`` the staging views and marts. Their catalog names are ``<name>_landing`` and so on.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "troylake"):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(
                f"A warehouse name is made of letters, digits and '_', not {name!r}"
            )
        self.spark, self.name = spark, name
        self.root = Location(spark, str(root))
        self.landing = Namespace(f"{name}_landing", self.root / "landing")
        self.loaded = Namespace(f"{name}_loaded", self.root / "loaded")
        self.raw = Namespace(f"{name}_raw", self.root / "raw")
        self.models = Namespace(f"{name}_models", self.root / "models")

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Create a uniquely named one-off warehouse, by default in a new shared directory."""
        scratch = Scratch(spark)
        return cls(spark, root or str(scratch.folder), scratch.name)
