"""A lease-based advisory lock on a folder, shared across applications."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession

from paystrata.sources.filesystem import StoragePath

_POLL_SECONDS = 0.2


class LakeLocked(RuntimeError):
    """Raised when another run holds the lock on the lake."""


def _acquire_lock(
    spark: SparkSession, folder: str, lease: timedelta, wait: bool
) -> StoragePath:
    generation = 0
    while not (lock := StoragePath(spark, f"{folder}/_runs/lock-{generation}")).claim():
        if (last_heartbeat := lock.modified_at()) is None:
            continue
        ttl = last_heartbeat + lease.total_seconds() - time.time()
        if ttl <= 0:
            generation += 1
        elif wait:
            time.sleep(_POLL_SECONDS)
        else:
            raise LakeLocked(
                f"another run holds {folder}; if it was killed, wait {ttl:.0f} seconds"
            )
    return lock


@contextmanager
def exclusive(
    spark: SparkSession,
    folder: str,
    lease: timedelta = timedelta(minutes=5),
    *,
    wait: bool = False,
) -> Iterator[None]:
    """Hold the folder's lock. If another run has it, ``wait`` for it or raise ``LakeLocked``.

    A heartbeat renews the lease by touching the lock file. A file not touched for a full ``lease``
    is a stale lock from a killed run. It is never deleted; runs move on to the next lock number,
    so two runs that detect it concurrently still contend for the same file.
    """
    lock = _acquire_lock(spark, folder, lease, wait)
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease.total_seconds() / 5):
            lock.touch()

    heartbeat = threading.Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        yield
    finally:
        released.set()
        heartbeat.join()
        lock.discard()
