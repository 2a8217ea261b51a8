"""Spark session configuration and concurrent execution of independent actions."""

import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keeps skewed blocks visible to adaptive execution in shuffles of over 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Multi-table jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's defaults would read a table of a few megabytes on one core and then shuffle it into 200 partitions.
LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("cashweir").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_MODE_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session has its own. The last overlapping context to exit unsets it."""
    ref_key = spark, name
    with _lock:
        if is_default := ref_key in _ref_counts or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_default:
            with _lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, **actions: Callable[[], Any]
) -> dict[str, Any]:
    """Run independent actions concurrently, so that small jobs can use cores left idle by a large one.

    Returns the results keyed by action name. If an action fails, its exception is raised after all actions finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
