"""Spark session setup, configurable limits and concurrent job submission."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigLimit:
    """A limit whose default can be overridden by setting ``key`` in the Spark config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table or model shard.
BROADCAST_BYTES = ConfigLimit("spark.foldwise.broadcastBytes", 32 << 20)
# Maximum rows per group sorted in a single task; larger groups are split into range slices.
WINDOW_ROWS = ConfigLimit("spark.foldwise.windowRows", 50_000)
# Maximum range slices per sort. Higher values give smaller slices but a larger plan that is slower to build.
MAX_SLICES = ConfigLimit("spark.foldwise.maxSlices", 16_384)
# Maximum number of independent jobs, such as fold fits, submitted concurrently.
CONCURRENT_JOBS = ConfigLimit("spark.foldwise.concurrentJobs", 10)
# Cluster-wide memory budget for data cached by concurrent fits. At least one fit always runs.
FIT_BYTES = ConfigLimit("spark.foldwise.fitBytes", 4 << 30)
# Above this row count, fold models are fitted in shared passes instead of with one estimator per fold.
SEPARATE_FIT_ROWS = ConfigLimit("spark.foldwise.separateFitRows", 50_000)


class OnceCache:
    """A thread-safe cache that computes the value for each key only once."""

    def __init__(self) -> None:
        self._locks, self._results = {}, {}

    def get(self, key: Hashable, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
        return self._results[key]


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library works with any other session too."""
    builder = SparkSession.builder.appName("foldwise").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently.

    The threads inherit the caller's scratch scope, job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS.of(spark)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
