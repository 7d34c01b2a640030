"""A lease-based lock that allows only one run at a time to write to a warehouse."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from troylake.runtime.files import Location

logger = logging.getLogger(__name__)

LEASE_SECONDS = 120
_HEARTBEAT_FILE = "alive"


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the warehouse lease."""


@contextmanager
def exclusive_run(
    root: Location, seconds: float = LEASE_SECONDS
) -> Iterator[Callable[[], None]]:
    """Hold the lease on ``root`` for a ``with`` block, or raise ``LeaseHeldError``.

    Leases are numbered directories, and only the highest number is valid. The holder periodically
    touches a heartbeat file in it and deletes the file on exit. If the run is killed, the lease
    expires after ``seconds``. A run that misses heartbeats for that long may lose the lease, so it
    should call the yielded ownership check between steps. The check also runs when the block ends.
    """
    leases_dir = root / "_leases"
    lease_number = _acquire_lease(leases_dir, seconds)
    heartbeat = leases_dir / lease_number / _HEARTBEAT_FILE
    stop_event = threading.Event()

    def check_lease() -> None:
        if _list_lease_numbers(leases_dir)[-1] != lease_number:
            raise LeaseHeldError(f"Another run has taken over {root}")

    def renew_lease() -> None:
        while not stop_event.wait(seconds / 4):
            try:
                heartbeat.touch()
            except Exception:
                logger.warning("Couldn't renew the lease on %s", root, exc_info=True)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield check_lease
        check_lease()
    finally:
        stop_event.set()
        heartbeat_thread.join()
        fs, path = heartbeat.hadoop()
        fs.delete(path, False)


def _acquire_lease(leases_dir: Location, seconds: float) -> str:
    """Acquire the next lease by renaming a staging directory. Exactly one concurrent run wins."""
    latest = max(_list_lease_numbers(leases_dir), default="0")
    if (
        time.time() - (leases_dir / latest).modification_times().get(_HEARTBEAT_FILE, 0)
        < seconds
    ):
        raise LeaseHeldError(f"Another run holds {leases_dir / latest}")
    lease_number = f"{int(latest) + 1:08d}"
    owner_id = f"run-{uuid.uuid4().hex}"
    staging_dir = leases_dir / f"{owner_id}.draft"
    for name in (owner_id, _HEARTBEAT_FILE):
        (staging_dir / name).touch()
    with suppress(OSError):
        staging_dir.move_to(leases_dir / lease_number)
    # If another run just created the target, the rename can still succeed by moving the staging
    # directory inside it, so verify ownership.
    if not (leases_dir / lease_number / owner_id).exists():
        raise LeaseHeldError(f"Another run holds {leases_dir / lease_number}")
    return lease_number


def _list_lease_numbers(leases_dir: Location) -> list[str]:
    return [name for name in leases_dir.names() if name.isdigit()]
