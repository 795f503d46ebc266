"""SparkSession helpers and default settings tuned for these jobs.

Results never depend on these settings: the library accepts any session, in any time zone, with or
without ANSI mode, and leaves its configuration unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import lru_cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A daily run generates more classes than the default 100, forcing the next run to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark re-renders the query plan after every stage, which is slow in the verbose format.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 6

_CONF_OVERRIDES_LOCK = Lock()
_CONF_OVERRIDES: dict[tuple, tuple[dict[str, str], int]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("spokemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Return a session clone with `settings` applied. File scans created in it retain them."""
    return _clone_session(spark, frozenset({**spark.conf.getAll, **settings}.items()))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings that have no per-query option.

    Contexts with the same settings may overlap across threads. The last to exit restores the
    original values.
    """
    override_key = (spark, frozenset(settings.items()))
    with _CONF_OVERRIDES_LOCK:
        original, ref_count = _CONF_OVERRIDES.get(override_key) or (
            {key: spark.conf.get(key) for key in settings},
            0,
        )
        _CONF_OVERRIDES[override_key] = original, ref_count + 1
        for key, value in settings.items():
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            original, ref_count = _CONF_OVERRIDES.pop(override_key)
            if ref_count > 1:
                _CONF_OVERRIDES[override_key] = original, ref_count - 1
            else:
                for key, value in original.items():
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently to use otherwise idle cores.

    Wait for all actions to finish, then return their results in order or raise the first error.
    Actions inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    clone = spark.newSession()
    for key, value in settings - clone.conf.getAll.items():
        # Application-wide settings cannot be set on a session, and already apply to it.
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    return clone
