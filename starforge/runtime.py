"""Spark session setup, the shared working directory, and concurrent job execution."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from operator import call
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended for performance and scalability. Results don't depend on them, so any session works.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with key cardinality, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # One load generates more classes than the default cache holds, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

_checkpoint_dir_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; `settings` override them."""
    builder = SparkSession.builder.appName("starforge")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starforge-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by `spark.checkpoint.dir`.

    A session on one machine may leave it unset and gets a temporary folder. A cluster may not:
    files on one executor's disk would be lost with that executor.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_process_temp_dir().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_work_dir_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, /, **aggregates: Column) -> dict[str, Any]:
    """Evaluate named aggregates over all of `rows` in a single pass."""
    (metrics,) = rows.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return metrics.asDict()


def checkpoint_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate named aggregates over them in the same pass.

    Task metrics are merged in arbitrary order, so use `measure` for reproducible floating-point sums.
    """
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if turned off."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * _BYTE_UNITS[unit]


def _total_bytes(rows: DataFrame) -> Column:
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return F.sum(
        F.octet_length(F.concat_ws("", *string_columns)) + 8 * len(rows.columns)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of `rows` as eight bytes per value plus all string data. Assumes a flat schema."""
    return measure(rows, size=_total_bytes(rows))["size"] or 0


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and estimate their size (see `estimate_size_bytes`) in the same pass."""
    checkpointed, metrics = checkpoint_with_metrics(rows, size=_total_bytes(rows))
    return checkpointed, metrics["size"] or 0


def broadcast_if_within_limit(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the session's broadcast threshold."""
    return (
        F.broadcast(rows) if size_bytes <= broadcast_limit(rows.sparkSession) else rows
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and add a broadcast hint if the result is within the broadcast threshold.

    Spark estimates an aggregate's size from its input, and would shuffle the large side of a join
    before runtime statistics are available. A large result falls back to the usual shuffle join.
    """
    return broadcast_if_within_limit(*checkpoint_with_size(rows))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` concurrently for each distinct item, so that small jobs don't leave the cluster idle.

    Results preserve the order of `items`. An error is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in dict.fromkeys(items)
        }
    return {item: future.result() for item, future in futures.items()}


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with `run_concurrently` and return their results in order."""
    return list(run_concurrently(spark, call, steps).values())
