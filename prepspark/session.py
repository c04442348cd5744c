"""Helpers for creating a Spark session and sharing it between concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM doesn't JIT-compile larger methods, which whole-stage codegen would produce for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Multi-upload jobs repeat the same query plans in every iteration; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Reduce driver overhead: Spark re-renders the plan after each AQE update and captures each column's call site.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming deduplication keeps one state entry per id, so store the state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("prepspark").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary after `df` without changing its rows.

    The JVM doesn't JIT-compile methods over 8,000 bytes, so they run about ten times slower. Coalescing to more
    partitions than the input has moves no data, but ends the codegen stage.
    """
    return df.coalesce(2**31 - 1)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
