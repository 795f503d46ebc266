"""A commit log of small, numbered JSON files that persists table, run and lock state."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from spokemart.storage.folders import Folder


class CommitConflict(RuntimeError):
    """Raised when another writer has committed since this writer last read the log."""


class CommitLog:
    """An append-only log of immutable, atomically written entries numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._seen = 0
        self.path = self._folder.path

    def last_number(self) -> int:
        """Return the latest entry number, or 0 for an empty log, in O(log n) existence checks."""
        step = 1
        while step:
            if self._folder.exists(_file_name(self._seen + step)):
                self._seen += step
                step *= 2
            else:
                step //= 2
        return self._seen

    def entry(self, number: int) -> dict:
        """Read the entry with the given number. Entry 0 is empty."""
        return json.loads(self._folder.read_text(_file_name(number))) if number else {}

    def latest(self) -> tuple[int, dict]:
        number = self.last_number()
        return number, self.entry(number)

    def append(self, entry: dict, after: int) -> int:
        """Commit `entry` as number `after + 1` and return that number."""
        if not self._folder.write_if_absent(_file_name(after + 1), json.dumps(entry)):
            raise CommitConflict(f"{self.path} was changed by another writer.")
        return after + 1


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
