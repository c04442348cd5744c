"""Helpers for comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def load(data_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing infinite values with NaN."""
    df = pd.read_parquet(f"{data_dir}/{table}.parquet")
    floats = df.select_dtypes("float")
    return df.assign(**floats.where(np.isfinite(floats)))


def values(df: DataFrame, column: str, order_by: str = "id") -> list[Any]:
    return [row[column] for row in df.orderBy(order_by).collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    # Cast to float32 so that rounding differences between engines don't affect the sort order.
    return 1, float(np.float32(value + math.pi)) if isinstance(value, float) else value


def _values_match(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_values_match, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, (int, float)):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def count_shuffled_rows(df) -> int:
    """Run a query and count the shuffle records written, including by stages that AQE removed from the final plan."""
    df.collect()
    stages = (
        df._jdf.queryExecution().executedPlan().context().stageCache().values().toList()
    )
    write_metrics = (
        stages.apply(i).plan().metrics().get("shuffleRecordsWritten")
        for i in range(stages.size())
    )
    return sum(metric.get().value() for metric in write_metrics if metric.isDefined())


def run_with_stage_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, list]:
    """Run `action` and return its result along with the Spark metrics for each stage of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return result, [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
