"""SparkSession creation and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import partial
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# The JVM does not JIT-compile methods above this size, which a wide projection can reach unless Spark splits it.
SPLIT_WIDE_PROJECTIONS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **SPLIT_WIDE_PROJECTIONS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Listing local files on the driver is faster than launching a parallel listing job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}

MAX_CONCURRENT_ACTIONS = 12

_SETTING_LOCKS: dict[str, RLock] = {}


def build_session(
    app_name: str = "tripflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, spark-submit supplies it."""
    local_conf = LOCAL_SETTINGS if master and _is_local(master) else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single JVM), such as ``local[8]``."""
    return _is_local(spark.sparkContext.master)


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit.

    The overrides are visible to other threads, so use this only for settings that cannot affect results.
    """
    with ExitStack() as stack:
        for key, value in sorted(settings.items()):
            stack.enter_context(_SETTING_LOCKS.setdefault(key, RLock()))
            previous = spark.conf.get(key, None)
            spark.conf.set(key, value)
            stack.callback(
                partial(spark.conf.unset, key)
                if previous is None
                else partial(spark.conf.set, key, previous)
            )
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
