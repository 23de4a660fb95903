"""File-based locking on shared storage to prevent concurrent runs of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from ticketlake.functions.times import utc_now
from ticketlake.sources.storage import StoragePath, TemporaryPath


class AlreadyRunningError(RuntimeError):
    """Another run holds the lock."""


@contextmanager
def exclusive_run(folder: StoragePath, lease: timedelta) -> Iterator[None]:
    """Hold the lock in `folder` for a `with` block, or raise `AlreadyRunningError` if another run holds it.

    Each run writes its lock file before checking for others, so two runs can never both acquire the lock. A killed
    run leaves a stale lock file, which is ignored once its lease expires.
    """
    lock_file = TemporaryPath(folder, "lock-")
    lock_file.create_json({"expires": (utc_now() + lease).isoformat()})
    try:
        for other_lock in (
            folder / name for name in folder.names() if name != lock_file.name
        ):
            if (
                expires_at := datetime.fromisoformat(other_lock.read_json()["expires"])
            ) > utc_now():
                raise AlreadyRunningError(
                    f"Another run holds {other_lock} until {expires_at} UTC"
                )
        yield
    finally:
        lock_file.remove()
