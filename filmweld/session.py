"""SparkSession setup for the CLI, and session utilities shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many short stages spend much of their time recompiling generated code and rendering plan updates.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("filmweld").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_parallelism(spark: SparkSession) -> int:
    """Estimate how many tasks can run concurrently.

    With dynamic allocation the cluster may not have scaled up yet, so the shuffle partition count is used as a hint.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(*funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables in threads so their Spark jobs can use idle cores, and return the results."""
    wrap_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [pool.submit(wrap_target(copy_context().run), func) for func in funcs]
        return [future.result() for future in futures]
