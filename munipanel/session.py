"""Spark session configuration and helpers for running small jobs concurrently in one session."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share their cleaning steps, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SCAN_BYTES = 16 * 1024 * 1024
SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_BYTES = 8 * 1024 * 1024

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "munipanel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster, memory and file system config comes from `settings` or spark-submit.

    The defaults only affect performance: job results do not depend on them.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Contexts may overlap across threads, so the setting is reference counted and unset when the last one exits.
    """
    ref_key = spark, key
    with _lock:
        is_managed = ref_key in _setting_ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            spark.conf.set(key, value)
            _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(key)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce scan and shuffle partition sizes to limit memory use per task.

    Spark sizes partitions by compressed bytes, up to 128 MB for a scan. Rows of short codes expand to dozens of
    times their on-disk size in a hash table or a sort. Explicit session settings take precedence.
    """
    with (
        default_setting(spark, SCAN_BYTES_SETTING, SCAN_BYTES),
        default_setting(spark, SHUFFLE_BYTES_SETTING, SHUFFLE_BYTES),
    ):
        yield


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Run one Spark job per item in a thread pool, and return the results in input order."""
    with ThreadPoolExecutor(parallelism) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
