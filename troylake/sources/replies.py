"""Transform provider responses into fetch outcomes and landing table rows.

A *fetch* is the set of attempts for one source that share a ``fetched_at``. Responses are validated
map-side, so resolving a fetch shuffles only a few small columns and never the history arrays.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from troylake.functions.dates import local_date
from troylake.functions.numbers import nan_to_null
from troylake.operators.joins import lookup_join
from troylake.operators.series import get_latest_version
from troylake.schemas import DOUBLE, FAILED, SUCCESS, TABLE_SCHEMAS, FeedKind

REQUEST_KEY = ("source_id", "fetched_at", "attempt")


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit and exponential backoff. The delay starts at ``base_delay`` seconds and doubles."""

    max_attempts: int = 3
    base_delay: float = 2

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.base_delay < 0:
            raise ValueError(
                f"A fetch takes at least one call and no negative wait: {self}"
            )

    def wait_before(self, attempt: int) -> float:
        return self.base_delay * 2 ** (attempt - 2)


NO_RETRY = RetryPolicy(max_attempts=1)


def validate_responses(
    responses: DataFrame, kind: FeedKind, check_dates: bool = True
) -> DataFrame:
    """Add ``entry_count`` and ``defect``, the validation error that blocks loading, if any."""
    dates = F.col(kind.entries).getField("date_text")
    defect = F.when(dates.isNull() | (F.array_size(dates) == 0), "No data for ")
    if check_dates:
        has_invalid_date = F.exists(
            dates, lambda text: text.isNotNull() & local_date(text).isNull()
        )
        defect = defect.when(has_invalid_date, "Bad date for ")
    return responses.withColumns(
        {
            "entry_count": F.array_size(dates),
            "defect": F.concat(defect, F.col("source_id")),
        }
    )


def build_fetch_outcomes(
    responses: DataFrame,
    catalog: DataFrame,
    kind: FeedKind,
    retry_policy: RetryPolicy = RetryPolicy(),
    check_dates: bool = True,
) -> DataFrame:
    """Build one audit row per fetch of a catalog source, including its number of ``attempts``.

    The first attempt that ``returned`` determines the outcome. The fetch still fails if that history
    is empty or has an unparseable date. If every attempt raised, the last error is reported.
    """
    return build_outcomes_from_validated(
        validate_responses(responses, kind, check_dates), catalog, kind, retry_policy
    )


def build_outcomes_from_validated(
    responses: DataFrame,
    catalog: DataFrame,
    kind: FeedKind,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Build fetch outcomes from ``validate_responses`` output, without reading the histories."""
    attempt = F.col("attempt")
    has_returned = F.col("error_message").isNull()
    attempts = responses.where(attempt.between(1, retry_policy.max_attempts)).select(
        "source_id",
        F.col("fetched_at").alias("last_updated"),
        has_returned.alias("returned"),
        F.when(has_returned, -attempt).otherwise(attempt).alias("precedence"),
        F.coalesce("error_message", "defect").alias("error_message"),
        F.col("entry_count").alias("entries"),
    )
    fetches = get_latest_version(
        attempts,
        ["source_id", "last_updated"],
        ["returned", "precedence", "error_message", "entries"],
    )
    target_tables = catalog.select("source_id", "target_table")
    is_success = F.col("error_message").isNull()
    return lookup_join(fetches, target_tables, ["source_id"]).select(
        F.lit(kind.name).alias("kind"),
        "source_id",
        "target_table",
        "last_updated",
        F.abs("precedence").alias("attempts"),
        F.when(is_success, F.col("entries"))
        .otherwise(0)
        .cast("bigint")
        .alias("row_count"),
        F.when(is_success, SUCCESS).otherwise(FAILED).alias("status"),
        "error_message",
        "returned",
    )


def get_successful_fetches(outcomes: DataFrame) -> DataFrame:
    """Return the response key and target table of every successful fetch."""
    return outcomes.where(F.col("status") == SUCCESS).select(
        "source_id",
        "target_table",
        F.col("last_updated").alias("fetched_at"),
        F.col("attempts").alias("attempt"),
    )


def get_latest_successful_fetches(outcomes: DataFrame) -> DataFrame:
    """Return each source's latest successful fetch for its snapshot, ignoring later failures."""
    return get_latest_version(
        get_successful_fetches(outcomes),
        ["source_id", "target_table"],
        ["fetched_at", "attempt"],
    )


def explode_response_entries(
    responses: DataFrame,
    fetches: DataFrame,
    kind: FeedKind,
    on: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Explode the responses matching ``fetches`` into entries, with ``row_no`` and NaN as null."""
    entry = F.col("entry")
    fields = [
        (nan_to_null(entry[f.name]) if f.dataType == DOUBLE else entry[f.name]).alias(
            f.name
        )
        for f in responses.schema[kind.entries].dataType.elementType
    ]
    return (
        responses.join(fetches, list(on))
        .select("*", F.posexplode(kind.entries).alias("position", "entry"))
        .select("*", (F.col("position") + 1).alias("row_no"), *fields)
        .drop(kind.entries, "position", "entry")
    )


def build_snapshot_rows(
    responses: DataFrame,
    fetches: DataFrame,
    kind: FeedKind,
    on: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Build landing table rows for ``fetches``, with local dates and ingestion timestamps."""
    derived_cols = {
        kind.date: local_date(F.col("date_text")),
        "ingested_at": F.col("fetched_at"),
    }
    entries = explode_response_entries(responses, fetches, kind, on)
    return entries.withColumns(derived_cols).select(*TABLE_SCHEMAS[kind.table].names)
