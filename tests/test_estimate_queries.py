"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math

import pandas as pd
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr

from prepspark.operators.profile import cardinality
from prepspark.operators.sketches import estimate_distinct, estimate_top_values
from prepspark.operators.statistics import TableStats
from prepspark.queries import estimates
from tests.support import load


def assert_near_quartiles(column: pd.Series, *quartiles: float) -> None:
    sorted_values = column.dropna().sort_values().tolist()
    for q, estimate in zip((0.25, 0.5, 0.75), quartiles):
        low = math.floor((q - 0.001) * len(sorted_values))
        high = math.ceil((q + 0.001) * len(sorted_values)) + 1
        assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def test_approx_outlier_bounds(spark, data_dir):
    readings = load(data_dir, "air_readings")
    rows = estimates.approx_outlier_bounds(spark, data_dir).collect()
    assert len(rows) == 11
    for row in rows:
        column = readings[row.column_name]
        assert row.value_count == column.count()
        assert_near_quartiles(column, row.q1, row.median_value, row.q3)
        margin = 1.5 * (row.q3 - row.q1)
        assert_allclose(
            [row.lower_bound, row.upper_bound],
            [row.q1 - margin, row.q3 + margin],
            atol=5.1e-5,
        )
        assert (
            row.outlier_count
            == ((column < row.lower_bound) | (column > row.upper_bound)).sum()
        )


def test_approx_robust_scaling(spark, data_dir):
    pm25 = load(data_dir, "air_readings").pm25
    actual = estimates.approx_robust_prepare(spark, data_dir).toPandas()
    ((q1, median, q3),) = (
        actual[["q1", "median_value", "q3"]].drop_duplicates().to_numpy()
    )
    assert (len(actual), actual.pm25.count()) == (len(pm25), pm25.count())
    assert_near_quartiles(pm25, q1, median, q3)
    clipped = actual.pm25.fillna(median).clip(
        q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    )
    assert_allclose(actual.scaled, (clipped - median) / (q3 - q1), atol=1e-12)


def test_approx_distinct_counts(spark, data_dir):
    passengers = load(data_dir, "passengers")
    rows = estimates.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == list(passengers.columns)
    for name, value_count, estimate, cardinality_class in rows:
        exact = passengers[name].nunique()
        assert (value_count, cardinality_class) == (
            passengers[name].count(),
            cardinality(exact),
        )
        assert abs(estimate - exact) <= (0.05 * exact if exact > 50 else 0)


def test_approx_top_values_are_exact_on_small_tables(spark, data_dir):
    passengers = load(data_dir, "passengers")
    rows = estimates.approx_top_values(spark, data_dir).collect()
    assert len({(row.column_name, row.category) for row in rows}) == 15
    for name, rank, category, estimate, value_count in rows:
        counts = passengers[name].value_counts()
        assert estimate == counts[category] == counts.iloc[rank - 1]
        assert value_count == counts.sum()


def test_approx_quartiles_on_large_input(spark):
    df = spark.range(200_000).selectExpr(
        "exp(3 * sin(id)) AS skewed", "1e9 + cos(id) AS narrow"
    )
    pdf = df.toArrow().to_pandas()
    for name, quartiles in TableStats(df, exact=False).quartiles(df.columns).items():
        assert_near_quartiles(pdf[name], *quartiles)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    num_rows = 90_000
    df = spark.range(num_rows).select(expr("IF(id % 3 = 0, 'hot', string(id)) AS code"))

    top_values = estimate_top_values(df, ["code"])["code"].top_values

    assert len(dict(top_values)) == 5
    assert (
        top_values[0][0] == "hot"
        and abs(top_values[0][1] - num_rows / 3) <= 0.001 * num_rows
    )
    assert all(
        int(value) % 3 and count <= 0.001 * num_rows for value, count in top_values[1:]
    )
    assert (
        abs(estimate_distinct(df, ["code"])["code"].distinct_count / 60_001 - 1) < 0.05
    )
