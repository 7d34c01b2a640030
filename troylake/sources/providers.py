"""Providers that fetch data for catalog sources, returning one response row per request."""

import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from troylake.functions.dates import timestamp_ntz_lit
from troylake.runtime.scratch import Scratch
from troylake.runtime.session import register_pickle_by_value
from troylake.schemas import TABLE_SCHEMAS, FeedKind
from troylake.sources.clients import Client
from troylake.sources.feeds import Feeds
from troylake.sources.replies import RetryPolicy

# Bounds task memory while responses queue up behind a request that is slow or waiting to retry.
_BUFFERED_RESPONSES_PER_CALL = 16


class Provider(Protocol):
    def replies(
        self,
        kind: FeedKind,
        catalog: DataFrame,
        scratch: Scratch,
        retry_policy: RetryPolicy,
    ) -> DataFrame:
        """Return responses in ``kind.reply_table``'s schema. Every read must give the same rows.

        A provider that must materialize responses to guarantee this uses the caller's ``scratch``.
        """


@dataclass(frozen=True)
class RecordedProvider:
    """Replays recorded responses from the feed directory, without retry delays."""

    feeds: Feeds

    def replies(
        self,
        kind: FeedKind,
        catalog: DataFrame,
        scratch: Scratch,
        retry_policy: RetryPolicy,
    ) -> DataFrame:
        return self.feeds.read(kind.reply_table)


@dataclass(frozen=True)
class LiveProvider:
    """Calls a client on the executors for every catalog source.

    ``clients`` maps a feed kind's name to its client. Failed requests are retried according to the
    job's retry policy. Errors are returned as rows, so one source can't fail the whole task. At most
    ``tasks * calls_per_task`` requests run concurrently; tune these to fit a provider's quota.
    """

    clients: Mapping[str, Client]
    tasks: int | None = None
    calls_per_task: int = 4
    fetched_at: datetime | None = None
    sleep: Callable[[float], None] = time.sleep

    def replies(
        self,
        kind: FeedKind,
        catalog: DataFrame,
        scratch: Scratch,
        retry_policy: RetryPolicy,
    ) -> DataFrame:
        table_schema = TABLE_SCHEMAS[kind.reply_table]
        fetch_schema = StructType(
            [field for field in table_schema if field.name != "fetched_at"]
        )
        arrow_schema = to_arrow_schema(fetch_schema)
        client = self.clients[kind.name]
        sleep = self.sleep
        num_threads = self.calls_per_task
        entries_col = kind.entries
        chunk_size = num_threads * _BUFFERED_RESPONSES_PER_CALL

        def fetch(source: dict) -> list[pa.RecordBatch]:
            return _fetch_with_retries(
                client, source, entries_col, arrow_schema, retry_policy, sleep
            )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(num_threads) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        for attempts in pool.map(
                            fetch, batch.slice(start, chunk_size).to_pylist()
                        ):
                            yield from attempts

        register_pickle_by_value()
        fetched_at = self.fetched_at or datetime.now(UTC).replace(tzinfo=None)
        responses = (
            catalog.where(F.col("feed_role").isin(*kind.roles))
            .select("provider", "source_id")
            .repartition(
                self.tasks or catalog.sparkSession.sparkContext.defaultParallelism
            )
            .mapInArrow(fetch_partition, fetch_schema)
            .withColumn("fetched_at", timestamp_ntz_lit(fetched_at))
            .select(*table_schema.names)
        )
        # Materialize eagerly: a lazy plan would call the provider again on every action.
        return scratch.materialize(responses)


def _fetch_with_retries(
    client: Client,
    source: dict,
    entries_col: str,
    schema: pa.Schema,
    retry_policy: RetryPolicy,
    sleep: Callable[[float], None],
) -> list[pa.RecordBatch]:
    """Fetch a source and return a one-row batch per attempt. Only errors are retried."""
    batches = []
    for attempt in range(1, retry_policy.max_attempts + 1):
        if attempt > 1:
            sleep(retry_policy.wait_before(attempt))
        request = {"source_id": source["source_id"], "attempt": attempt}
        try:
            response = client(source["provider"], source["source_id"])
            success_row = {
                **request,
                entries_col: response.entries,
                "unit_label": response.unit_label,
            }
            return [*batches, pa.RecordBatch.from_pylist([success_row], schema)]
        except Exception as error:
            error_row = {**request, "error_message": f"{type(error).__name__}: {error}"}
            batches.append(pa.RecordBatch.from_pylist([error_row], schema))
    return batches
