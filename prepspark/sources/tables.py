"""Read typed tables and build small summary DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from prepspark.functions.families import nullify_non_finite
from prepspark.session import run_concurrently


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir` as stored."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`, replacing NaN and infinity with null."""
    return nullify_non_finite(read_raw_table(spark, data_dir, name))


def create_small_table(
    spark: SparkSession,
    rows: Iterable[Sequence[Any] | Mapping[str, Any]],
    schema: StructType | str,
) -> DataFrame:
    """Create a DataFrame of fitted values or column statistics from tuples or mappings keyed by column name."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_small_table(spark, [], schema)


def summarise_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Collection[str],
    summary_fn: Callable[[str, DataFrame], list[tuple]],
    schema: str,
) -> DataFrame:
    """Summarise several tables concurrently and return the combined rows with a `table_name` column."""

    def summarise_table(name: str) -> list[tuple]:
        return [
            (name, *row) for row in summary_fn(name, read_table(spark, data_dir, name))
        ]

    summaries = run_concurrently(
        spark, *(partial(summarise_table, name) for name in table_names)
    )
    return create_small_table(
        spark,
        (row for summary in summaries for row in summary),
        f"table_name STRING, {schema}",
    )
