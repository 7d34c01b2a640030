"""The append-only log of fetch outcomes."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from troylake.schemas import TABLE_SCHEMAS, TEXT
from troylake.storage.batches import BatchPartitionedTable
from troylake.storage.warehouse import Namespace

logger = logging.getLogger(__name__)

AUDIT_TABLE = "ingestion_log"
MAX_APPEND_ATTEMPTS = 3
APPEND_WAIT_SECONDS = 2
_LEGACY_PARTITION = "earlier"


class AuditLog:
    """The ``ingestion_log`` table of a namespace; both are created by the first append.

    Each append atomically adds a partition named after its ``load_id``. Existing data is never
    rewritten. Appends are idempotent: a load that is rerun after a failure logs each fetch once.
    """

    def __init__(
        self, namespace: Namespace, sleep: Callable[[float], None] = time.sleep
    ):
        self._namespace, self._sleep = namespace, sleep
        schema = StructType([*TABLE_SCHEMAS[AUDIT_TABLE], StructField("load_id", TEXT)])
        self._table = BatchPartitionedTable(
            namespace.place_for(AUDIT_TABLE), schema, "load_id"
        )

    def start_from(self, legacy_df: DataFrame | None) -> None:
        """Import the rows of a legacy log, unless they have already been imported."""
        if legacy_df is not None and _LEGACY_PARTITION not in self._table.batches():
            self.append(legacy_df, _LEGACY_PARTITION)

    def append(self, outcomes: DataFrame, load_id: str) -> None:
        """Append one row per outcome, trying up to ``MAX_APPEND_ATTEMPTS`` times."""
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            try:
                self._add_new(outcomes, load_id)
                break
            except Exception:
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise
                logger.warning(
                    "Audit append %s failed, trying again", load_id, exc_info=True
                )
                self._sleep(APPEND_WAIT_SECONDS)
        self._namespace.publish(AUDIT_TABLE, self._table)

    def read(self) -> DataFrame:
        return self._table.read().drop("load_id")

    def _add_new(self, df: DataFrame, load_id: str) -> None:
        prior_batches = [
            batch
            for batch in self._table.batches()
            if batch.partition("~")[0] == load_id
        ]
        new_df = df.join(
            self._table.read(only=prior_batches), ["source_id", "last_updated"], "anti"
        )
        self._table.add(
            f"{load_id}~{len(prior_batches) + 1}" if prior_batches else load_id, new_df
        )
