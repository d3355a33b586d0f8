"""A lease that lets only one job at a time write to a location."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from rowtrail.sources.files import StoragePath

LEASE_SECONDS = 60.0


class WriterActive(RuntimeError):
    """Another job is writing to the location."""


class WriterLease:
    """An exclusive write lease on a location.

    Leases are numbered files under ``_writers``, and the highest number is the current lease. A lease ends when its
    holder releases it or fails to renew it within LEASE_SECONDS, for example after a crash.
    """

    def __init__(self, location: StoragePath, number: int):
        self._location, self._number = location, number

    @classmethod
    def newest(cls, location: StoragePath) -> "WriterLease | None":
        numbers = [
            int(name) for name in (location / "_writers").names() if name.isdigit()
        ]
        return cls(location, max(numbers)) if numbers else None

    @classmethod
    def acquire(cls, location: StoragePath) -> "WriterLease":
        """Acquire the next lease. Raises WriterActive if another job holds the current one."""
        latest_lease = cls.newest(location)
        conflict_error = WriterActive(
            f"another job is already writing to {location}; stop it first"
        )
        if latest_lease and latest_lease.is_held():
            raise conflict_error
        lease = cls(location, latest_lease._number + 1 if latest_lease else 0)
        try:
            lease._file().publish_text(location.spark.sparkContext.applicationId)
        except FileExistsError:
            raise conflict_error from None
        return lease

    def is_held(self) -> bool:
        return (
            not self._file(".released").exists()
            and time.time() - self._file().modified_at() < LEASE_SECONDS
        )

    def check(self) -> None:
        """Raise WriterActive if this lease has expired and another job has taken over."""
        if WriterLease(self._location, self._number + 1)._file().exists():
            raise WriterActive(f"another job has taken over {self._location}")

    def renew(self) -> None:
        self._file().write_text(self._location.spark.sparkContext.applicationId)

    def release(self) -> None:
        self._file(".released").write_text("")

    def request_stop(self) -> None:
        """Signal the lease holder, which may be another application, to stop."""
        self._file(".stop").write_text("")

    def is_stop_requested(self) -> bool:
        return self._file(".stop").exists()

    def _file(self, suffix: str = "") -> StoragePath:
        return self._location / f"_writers/{self._number:08d}{suffix}"


@contextmanager
def holding_lease(location: StoragePath) -> Iterator[None]:
    """Hold a location's write lease until the block exits, renewing it from a background thread."""
    lease = WriterLease.acquire(location)
    stop_event = threading.Event()

    def renew_periodically() -> None:
        while not stop_event.wait(LEASE_SECONDS / 4):
            lease.renew()

    heartbeat_thread = threading.Thread(target=renew_periodically, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.release()


def get_active_lease(location: StoragePath) -> WriterLease | None:
    """Return the active lease for a location, or None if no job holds one."""
    lease = WriterLease.newest(location)
    return lease if lease and lease.is_held() else None


def stop_writer(location: StoragePath) -> bool:
    """Signal a location's writer to stop and wait for its lease to end. Returns whether a writer was active."""
    lease = get_active_lease(location)
    if lease:
        lease.request_stop()
        while lease.is_held():
            time.sleep(0.2)
    return lease is not None
