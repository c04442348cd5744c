"""Table profiling: missing values, distinct counts, distributions and candidate target columns."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepspark.functions.families import (
    CATEGORICAL,
    family,
    numeric_columns,
    scalar_columns,
)
from prepspark.functions.rounding import round_half_up, percent
from prepspark.functions.sql import quoted
from prepspark.operators.long_form import ValueCounts
from prepspark.operators.statistics import Distribution, Frequencies, TableStats
from prepspark.session import run_concurrently

# Maximum distinct count for each cardinality level. Anything above is "high".
CARDINALITY_THRESHOLDS = {"binary": 2, "low": 10, "medium": 50}
MAX_TARGET_CLASSES = 10
PREVIEW_ROWS = 8

_PROBE_ROWS = 1000


def cardinality(distinct_count: int) -> str:
    return next(
        (
            name
            for name, threshold in CARDINALITY_THRESHOLDS.items()
            if distinct_count <= threshold
        ),
        "high",
    )


def target_kind(distinct_count: int) -> str | None:
    """Return the classification task for a target with this distinct count, or None if it is unsuitable."""
    if distinct_count == 2:
        return "binary classification"
    return (
        "multiclass classification"
        if 2 < distinct_count <= MAX_TARGET_CLASSES
        else None
    )


def format_numeric_stats(distribution: Distribution) -> dict[str, Any]:
    """Format a distribution's statistics for reporting, rounded to four decimals."""
    moments = distribution.moments
    quartiles = distribution.quartiles
    metrics = {
        "mean_value": moments.mean,
        "median_value": quartiles and quartiles.median,
        "std_value": moments.sample_deviation,
        "min_value": moments.minimum,
        "max_value": moments.maximum,
        "skewness": distribution.skewness,
        "kurtosis": distribution.kurtosis,
    }
    rounded = {name: round_half_up(value) for name, value in metrics.items()}
    return {
        "value_count": moments.count,
        **rounded,
        "outlier_count": distribution.outliers,
    }


@dataclass(frozen=True)
class ColumnProfile:
    """Statistics for one column. Nested columns have no `frequencies`; only numeric ones have a `distribution`."""

    name: str
    column_no: int
    data_type: str
    family: str
    row_count: int
    missing_count: int
    frequencies: Frequencies | None
    distribution: Distribution | None

    @property
    def distinct_count(self) -> int | None:
        return self.frequencies and self.frequencies.distinct_count

    def record(self) -> dict[str, Any]:
        is_categorical = self.family == CATEGORICAL
        record = {
            "column_name": self.name,
            "column_no": self.column_no,
            "data_type": self.data_type,
            "family": self.family,
            "row_count": self.row_count,
            "missing_count": self.missing_count,
            "missing_pct": percent(self.missing_count, self.row_count),
            "distinct_count": self.distinct_count,
            "cardinality": cardinality(self.distinct_count) if is_categorical else None,
            "target_kind": target_kind(self.distinct_count or 0),
        }
        if is_categorical:
            record["top_values"] = [
                {"category": value, "value_count": n}
                for value, n in self.frequencies.top_values
            ]
        return record | (
            format_numeric_stats(self.distribution) if self.distribution else {}
        )


@dataclass(frozen=True)
class TableProfile:
    row_count: int
    duplicate_rows: int
    columns: tuple[ColumnProfile, ...]

    def summary(self) -> dict[str, int]:
        return {
            "row_count": self.row_count,
            "column_count": len(self.columns),
            "missing_cells": sum(column.missing_count for column in self.columns),
            "duplicate_rows": self.duplicate_rows,
        }

    def records(self) -> list[dict[str, Any]]:
        return [column.record() for column in self.columns]


def profile_table(stats: TableStats) -> TableProfile:
    """Profile every column. The number of scans doesn't depend on the number of columns."""
    df = stats.df
    (missing_counts, duplicate_count), frequencies, distributions = run_concurrently(
        df.sparkSession,
        lambda: (stats.missing_counts(), stats.duplicate_rows()),
        lambda: stats.frequencies(scalar_columns(df)),
        lambda: stats.distributions(numeric_columns(df)),
    )
    column_profiles = (
        ColumnProfile(
            field.name,
            column_no,
            field.dataType.simpleString(),
            family(field.dataType),
            stats.row_count(),
            missing_counts[field.name],
            frequencies.get(field.name),
            distributions.get(field.name),
        )
        for column_no, field in enumerate(df.schema, 1)
    )
    return TableProfile(stats.row_count(), duplicate_count, tuple(column_profiles))


def preview_rows(df: DataFrame) -> list[dict[str, str]]:
    """Return the first rows with values cast to strings and nulls replaced by ''."""
    string_df = df.selectExpr(
        *(f"coalesce(string({quoted(name)}), '')" for name in df.columns)
    )
    return [dict(zip(df.columns, row)) for row in string_df.take(PREVIEW_ROWS)]


def find_target_candidates(df: DataFrame) -> dict[str, int]:
    """Return the exact distinct count of each column that has 2 to 10 distinct values in the full table.

    A column with more than ten distinct values in any subset of rows cannot qualify. A small sample
    therefore safely prunes high-cardinality columns, and only the rest are counted in full.
    """
    columns = scalar_columns(df)
    sample_rows = df.selectExpr(*map(quoted, columns)).take(_PROBE_ROWS)
    excluded = {
        name
        for name, values in zip(columns, zip(*sample_rows))
        if len(set(values) - {None}) > MAX_TARGET_CLASSES
    }
    counts = count_distinct_values(
        df, [name for name in columns if name not in excluded]
    )
    return {name: count for name, count in counts.items() if target_kind(count)}


def count_distinct_values(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Return the exact distinct count of each column."""
    if not columns:
        return {}
    counts = dict(
        ValueCounts.of(df, columns)
        .present()
        .groupBy("feature")
        .agg(F.count("*"))
        .collect()
    )
    return {name: counts.get(feature, 0) for feature, name in enumerate(columns)}
