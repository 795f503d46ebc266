"""A lease-based lock that gives one run at a time exclusive access to a folder."""

from __future__ import annotations

import logging
import time
from datetime import timedelta
from threading import Event, Lock, Thread

from pyspark.sql import SparkSession

from spokemart.storage.commits import CommitConflict, CommitLog

log = logging.getLogger(__name__)

_BEATS_PER_DURATION, _SHORTEST_PAUSE_S = 3, 0.5


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the lease."""


class Lease:
    """A context manager that holds a lease while a heartbeat keeps renewing it for `duration`.

    If a run is killed, its lease soon expires. Another run waits for expiry if the remaining time
    is within its `patience` timeout, but fails as soon as the holder renews. A stalled run that has
    lost its lease detects this at its next renewal.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        duration: timedelta,
        patience: timedelta = timedelta(0),
    ) -> None:
        self._log = CommitLog(spark, path)
        self._duration_s = duration.total_seconds()
        self._patience_s = patience.total_seconds()
        self._number = 0
        self._renewing, self._released = Lock(), Event()

    def __enter__(self) -> Lease:
        self._number, state = self._log.latest()
        while (remaining_s := state.get("expires", 0) - time.time()) > 0:
            if (
                remaining_s > self._patience_s
                or self._log.last_number() != self._number
            ):
                raise LeaseHeldError(f"{self._log.path} is held by another run.")
            time.sleep(min(remaining_s, _SHORTEST_PAUSE_S))
        self.renew()
        self._released.clear()
        self._heartbeat = Thread(target=self._beat, daemon=True)
        self._heartbeat.start()
        return self

    def __exit__(self, *error) -> None:
        self._released.set()
        self._heartbeat.join()
        if self._log.last_number() == self._number:
            self._log.append({"expires": 0}, after=self._number)

    def renew(self) -> None:
        """Extend the lease immediately. Raises LeaseHeldError if the lease was lost."""
        with self._renewing:
            try:
                entry = {"expires": time.time() + self._duration_s}
                self._number = self._log.append(entry, after=self._number)
            except CommitConflict as conflict:
                raise LeaseHeldError(
                    f"{self._log.path} was taken by another run."
                ) from conflict

    def _beat(self) -> None:
        interval_s = max(self._duration_s / _BEATS_PER_DURATION, _SHORTEST_PAUSE_S)
        while not self._released.wait(interval_s):
            try:
                self.renew()
            except LeaseHeldError:
                return
            except Exception as error:
                log.warning(
                    "%s could not be renewed, and is tried again: %s",
                    self._log.path,
                    error,
                )
