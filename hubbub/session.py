"""SparkSession creation and helpers."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, carries no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Seven concurrent streams generate more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# One lock per session: micro-batches run in their own session, and must not block on the one that started the stream.
_settings_locks: WeakKeyDictionary[SparkSession, threading.RLock] = WeakKeyDictionary()


def build_session(
    app_name: str = "hubbub",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for this library. The tuning does not affect results, so any session can be used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # Streams cannot coalesce small partitions as batch queries do, and the default of 200 is too many for local mode.
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    with _settings_locks.setdefault(spark, threading.RLock()):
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


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
