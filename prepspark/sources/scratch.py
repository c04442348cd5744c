"""Materialize intermediate tables in the shared folder configured by `spark.checkpoint.dir`.

A materialized table survives executor loss, truncates the lineage and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from prepspark.errors import PreparationError
from prepspark.session import run_concurrently
from prepspark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# A thread-local property, which `run_concurrently` propagates to its worker threads.
_SCRATCH_SPACE_SETTING = "prepspark.scratchSpace"
# Parquet files split only at row group boundaries. Small row groups let many tasks read a few files in parallel.
_ROW_GROUP_BYTES = 2 * 2**20


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path that all executors can access."""
    parent = (
        spark.sparkContext.getLocalProperty(_SCRATCH_SPACE_SETTING)
        or f"{_shared_root(spark).rstrip('/')}/prepspark"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    Anything needed afterwards must be written to a path chosen before entering the block.
    """
    previous = spark.sparkContext.getLocalProperty(_SCRATCH_SPACE_SETTING)
    folder = new_scratch_path(spark, "space")
    spark.sparkContext.setLocalProperty(_SCRATCH_SPACE_SETTING, folder)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCRATCH_SPACE_SETTING, previous)
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once, write it to scratch space and return a DataFrame backed by the written files."""
    folder = new_scratch_path(df.sparkSession, label)
    _write_parquet(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_parts(
    spark: SparkSession, label: str, *builders: Callable[[], DataFrame]
) -> DataFrame:
    """Concurrently build and materialize DataFrames with the same schema, and return their union."""

    def build_and_write(builder: Callable[[], DataFrame], folder: str) -> DataFrame:
        df = builder()
        _write_parquet(df, folder)
        return df

    folders = [new_scratch_path(spark, label) for _ in builders]
    written = run_concurrently(
        spark,
        *(
            partial(build_and_write, builder, folder)
            for builder, folder in zip(builders, folders)
        ),
    )
    return spark.read.schema(written[0].schema).parquet(*folders)


def _write_parquet(df: DataFrame, folder: str) -> None:
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(folder)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise PreparationError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a temporary folder for local mode, where any folder is shared. The session config is not modified."""
    return Path(tempfile.mkdtemp(prefix="prepspark-")).as_uri()
