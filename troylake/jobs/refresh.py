"""Run the end-to-end refresh, either as a single job or as resumable daily tasks."""

import logging
import re
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from troylake.jobs.build import (
    register_models,
    build_and_validate,
    build_models,
    validate_models,
)
from troylake.jobs.ingest import ingest, ingest_all
from troylake.operators.checks import raise_on_failure
from troylake.runtime.files import Journal
from troylake.runtime.session import run_concurrently
from troylake.schemas import FAILED, QUOTES, SERIES, SUCCESS, FeedKind
from troylake.sources.feeds import Feeds
from troylake.sources.providers import Provider, RecordedProvider
from troylake.sources.replies import RetryPolicy
from troylake.storage.audit import AuditLog
from troylake.storage.lease import exclusive_run
from troylake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_DOWNSTREAM_TASKS = ("build_models", "validate")
TASKS = ("ingest_series", "ingest_quotes", *_DOWNSTREAM_TASKS)
MAX_TASK_ATTEMPTS = 2
TASK_RETRY_SECONDS = 300


def full_refresh(
    warehouse: Warehouse,
    feeds: Feeds,
    provider: Provider | None = None,
    strict: bool = False,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Ingest all sources, rebuild all models, and return the data quality report.

    If a source fails, the models use its previous snapshot. A model build error always fails the
    run; a failed check does so only with ``strict``. If no ``provider`` is given, the responses
    recorded in the feed directory are replayed.
    """
    provider = provider or RecordedProvider(feeds)
    with exclusive_run(warehouse.root) as check_lease:
        run_concurrently(
            warehouse.spark,
            partial(_seed_audit_log, warehouse, feeds),
            partial(ingest_all, warehouse, feeds, provider, retries),
        )
        check_lease()
        report_df = build_and_validate(warehouse, feeds)
    if strict:
        raise_on_failure(report_df)
    return report_df


class DailyRun:
    """Runs one day's refresh as four tasks that any scheduler can trigger.

    Each task depends only on the persisted output of upstream tasks, and every outcome is recorded
    under ``run_id``. Restarting the same run, in any session, skips completed tasks. Tasks are
    idempotent: rerunning an interrupted task overwrites its earlier output.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Feeds,
        run_id: str,
        provider: Provider | None = None,
        retry_seconds: float = TASK_RETRY_SECONDS,
        sleep: Callable[[float], None] = time.sleep,
        retries: RetryPolicy = RetryPolicy(),
    ):
        if not re.fullmatch(r"\w[\w.-]*", run_id, re.ASCII):
            raise ValueError(
                f"A run id is made of letters, digits, '_', '.' and '-': {run_id!r}"
            )
        self.warehouse = warehouse
        self.feeds = feeds
        self.run_id = run_id
        self.provider = provider or RecordedProvider(feeds)
        self.retries = retries
        self.journal = Journal(warehouse.root / "runs" / run_id)
        self._pause = partial(sleep, retry_seconds)
        self._report: DataFrame | None = None

    def run(self, tasks: Sequence[str] = TASKS) -> dict[str, str]:
        """Run the ``tasks`` that haven't succeeded yet, in order, stopping if one fails twice."""
        with exclusive_run(self.warehouse.root) as check_lease:
            self._report = None
            for task in sorted(tasks, key=TASKS.index):
                if self.statuses().get(task) != SUCCESS and not self._run_task(
                    task, check_lease
                ):
                    break
        return self.statuses()

    def statuses(self) -> dict[str, str]:
        """Return each task's latest status, omitting any invalidated by a later upstream run."""
        statuses = {}
        for record in self.journal.records():
            for downstream_task in _DOWNSTREAM_TASKS:
                if TASKS.index(downstream_task) > TASKS.index(record["task"]):
                    statuses.pop(downstream_task, None)
            statuses[record["task"]] = record["status"]
        return statuses

    def ingest_series(self) -> None:
        self._ingest(SERIES)

    def ingest_quotes(self) -> None:
        self._ingest(QUOTES)

    def build_models(self) -> None:
        self._report = None
        build_models(self.warehouse, self.feeds)

    def validate(self) -> None:
        """Raise if any data quality check fails. The marts remain published either way."""
        # The models can't change while the lease is held, so a retry can reuse the report.
        if self._report is None:
            register_models(self.warehouse, self.feeds)
            self._report = validate_models(self.warehouse)
        raise_on_failure(self._report)

    def _ingest(self, kind: FeedKind) -> None:
        load_id = f"{kind.name}-{self.run_id}"
        run_concurrently(
            self.warehouse.spark,
            partial(_seed_audit_log, self.warehouse, self.feeds),
            partial(
                ingest,
                self.warehouse,
                self.feeds,
                self.provider,
                kind,
                self.retries,
                load_id,
            ),
        )

    def _run_task(self, task: str, check_lease: Callable[[], None]) -> bool:
        for attempt in range(1, MAX_TASK_ATTEMPTS + 1):
            if attempt > 1:
                self._pause()
            check_lease()
            try:
                getattr(self, task)()
            except Exception as error:
                logger.warning("Task %s of run %s failed: %s", task, self.run_id, error)
                self._record(task, attempt, FAILED, f"{type(error).__name__}: {error}")
            else:
                self._record(task, attempt, SUCCESS, None)
                return True
        return False

    def _record(self, task: str, attempt: int, status: str, error: str | None) -> None:
        ended_at = datetime.now(UTC).isoformat()
        self.journal.append(
            task=task, attempt=attempt, status=status, error=error, at=ended_at
        )


def _seed_audit_log(warehouse: Warehouse, feeds: Feeds) -> None:
    AuditLog(warehouse.landing).start_from(feeds.read_if_present("ingestion_log"))
