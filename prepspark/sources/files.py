"""Helpers for small files and folder listings on any file system that Spark can access."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, source)
    if exists(spark, destination) or not file_system.rename(
        source_path, resolve_hadoop_path(spark, destination)[1]
    ):
        raise OSError(f"Could not move {source} to {destination}")


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a new UTF-8 file. Fails if the file already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_records(
    spark: SparkSession, path: str, records: Iterable[Mapping[str, Any]]
) -> None:
    """Write a small report as JSON Lines, readable with `spark.read.json`."""
    write_text(
        spark,
        path,
        "".join(json.dumps(record, default=_json_default) + "\n" for record in records),
    )


def read_records(spark: SparkSession, path: str) -> list[dict[str, Any]]:
    return [json.loads(line) for line in read_text(spark, path).splitlines()]


def _json_default(value: Any) -> float | str:
    return float(value) if isinstance(value, Decimal) else str(value)
