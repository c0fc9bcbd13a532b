"""Spark session setup and helpers for parallel execution and caching."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8

_cache_ref_counts: Counter[int] = Counter()
_cache_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wheelsdown").config(
        map={**SESSION_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = MAX_CONCURRENT_STEPS
) -> list[Any]:
    """Run independent steps concurrently, so that one step's small final stages don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def run_parallel_named(
    spark: SparkSession,
    steps: Mapping[Key, Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_STEPS,
) -> dict[Key, Result]:
    """Run named steps with ``run_parallel`` and return their results keyed by name."""
    return dict(
        zip(steps, run_parallel(spark, *steps.values(), at_once=at_once), strict=True)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the context. Lineage is preserved, so lost partitions are recomputed.

    Equivalent plans share one Spark cache entry, so it is reference-counted and unpersisted when the last user exits.
    """
    plan_hash = frame.semanticHash()
    with _cache_lock:
        frame.persist()
        _cache_ref_counts[plan_hash] += 1
    try:
        yield frame
    finally:
        with _cache_lock:
            _cache_ref_counts[plan_hash] -= 1
            if not _cache_ref_counts[plan_hash]:
                del _cache_ref_counts[plan_hash]
                frame.unpersist()
