"""SparkSession builders and helpers for temporary settings and concurrent actions."""

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and verbosity, not results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Short runs finish before the optimising JIT compiler (C2) pays off, so use only C1.
_SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Maximum concurrent partition writers per task. Beyond this, Spark sorts the remaining rows.
MAX_OPEN_FILES = 16

_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_writers_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit`` or Spark's defaults."""
    builder = SparkSession.builder.appName("dealerlake")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session sized for up to a few million rows."""
    cores = cores or os.cpu_count()
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": _SHORT_RUN_JVM_OPTIONS,
        "spark.buffer.pageSize": "4m",
    }
    return build_session({**local_settings, **(settings or {})})


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent partition writers, unless the session already sets its own limit.

    Spark would otherwise sort each task's rows by partition first, spilling on large tasks.
    The setting must not change mid-write, so it is reference-counted and only unset when the last
    thread exits.
    """
    with _unsorted_writers_lock:
        is_managed = (
            spark in _unsorted_writers
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _unsorted_writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
