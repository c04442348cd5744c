from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from prepspark.functions.rounding import round_half_up, percent, ratio_sql
from prepspark.operators.charts import column_charts
from prepspark.operators.matrices import correlations, covariance
from prepspark.operators.profile import profile_table, find_target_candidates
from prepspark.operators.quantiles import compute_group_quartiles
from prepspark.operators.skew import KeySalting
from prepspark.operators.statistics import Moments, TableStats
from prepspark.sources.tables import create_small_table
from tests.support import assert_same_rows

QUARTILE_PROBABILITIES = [0.25, 0.5, 0.75]


def compute_stats(spark, *numbers) -> TableStats:
    return TableStats(create_small_table(spark, zip(numbers), "x DOUBLE"))


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=60))
def test_quartiles_match_numpy_for_any_doubles(spark, tight_limits, numbers):
    actual = compute_stats(spark, *numbers).quartiles(["x"])["x"]
    lower, upper = (
        np.quantile(numbers, QUARTILE_PROBABILITIES, method=method)
        for method in ("lower", "higher")
    )
    tolerance = 1e-15 * np.maximum(abs(lower), abs(upper)) + 1e-320
    assert (
        abs(np.array(actual) - np.quantile(numbers, QUARTILE_PROBABILITIES))
        <= tolerance
    ).all()


def test_quartiles_converge_over_multiple_passes(spark, tight_limits):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "narrow": 1e9 + rng.normal(size=5001),
            "signed": rng.standard_cauchy(5001),
            "tied": np.where(
                rng.random(5001) < 0.4, 1.0, 1 + rng.normal(size=5001) / 1e6
            ),
            "adjacent": 1 + rng.integers(40, size=5001) * np.finfo(float).eps,
        }
    )
    actual = TableStats(spark.createDataFrame(pdf).repartition(3)).quartiles(list(pdf))
    assert {name: list(actual[name]) for name in pdf} == pdf.quantile(
        QUARTILE_PROBABILITIES
    ).to_dict("list")


def test_group_quartiles_match_pandas_for_hot_and_regular_keys(spark, tight_limits):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "g": np.r_[np.zeros(300, int), rng.integers(1, 90, 300)],
            "x": rng.normal(size=600).round(1),
        }
    )
    df = spark.createDataFrame(pdf)
    actual = compute_group_quartiles(df, ["g"], KeySalting.measure(df, ["g"])).collect()
    assert_same_rows(
        actual,
        pdf.groupby("g").x.quantile(QUARTILE_PROBABILITIES).unstack().itertuples(),
    )


@pytest.mark.parametrize(
    "numbers",
    [[], [None], [1.0], [1.0, 4.0], [1.0, 2.0, 9.0], [0.1] * 7, [1.0, 2.0, 4.0, 90.0]],
)
def test_distribution_stats_match_pandas_on_small_samples(spark, numbers):
    series = pd.Series(numbers, dtype=float)
    stats = compute_stats(spark, *numbers).distributions(["x"])["x"]
    actual = (
        stats.moments.mean,
        stats.moments.sample_deviation,
        stats.skewness,
        stats.kurtosis,
    )
    expected = series.mean(), series.std(), series.skew(), series.kurt()
    assert_same_rows(
        [actual], [[None if math.isnan(value) else value for value in expected]]
    )


def test_moments_ignore_nan_and_infinity(spark):
    assert compute_stats(spark, math.nan, math.inf, -math.inf, None).moments(["x"]) == {
        "x": Moments()
    }


def test_mean_preserves_precision_with_large_offset(spark):
    numbers = 1e9 + np.random.default_rng(3).random(50_000)
    assert compute_stats(spark, *numbers).moments(["x"])["x"].mean == pytest.approx(
        math.fsum(numbers) / 50_000, abs=2e-7
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    assert (
        compute_stats(spark, -0.1, 0.2, 0.3, 0.4, 0.7)
        .distributions(["x"])["x"]
        .outliers
        == 0
    )
    assert (
        compute_stats(spark, -0.1, 0.2, 0.3, 0.4, 0.700001)
        .distributions(["x"])["x"]
        .outliers
        == 1
    )


def test_rounds_half_away_from_zero(spark):
    assert (
        round_half_up(2.675, 2),
        round_half_up(-0.125, 2),
        round_half_up(1e300),
        percent(1, 800),
    ) == (2.68, -0.13, 1e300, 0.13)
    rounded_ratio, undefined_ratio = spark.sql(
        f"SELECT {ratio_sql('201L', '200L', 2)}, {ratio_sql('1L', '0L', 2)}"
    ).first()
    assert (str(rounded_ratio), undefined_ratio) == ("1.01", None)


def test_correlation_handles_low_variance_in_pairwise_complete_rows(spark):
    rows = [(float(n), None, None) for n in range(200)]
    rows += [(1e9 + n, 2.0 * n, None) for n in range(5)] + [
        (0.1, None, float(n)) for n in range(5)
    ]
    actual = correlations(
        create_small_table(spark, rows, "a DOUBLE, b DOUBLE, c DOUBLE"), ["a", "b", "c"]
    )
    assert [(pair.pair_count, pair.correlation) for pair in actual] == [
        (5, pytest.approx(1)),
        (5, None),
        (0, None),
    ]


def test_covariance_is_exactly_zero_for_constants_and_requires_two_rows(spark):
    vectors_df = spark.range(9).selectExpr("array(0.1D, 1e9D + id) AS v")
    assert covariance(vectors_df, "v", 2).matrix.tolist() == [[0, 0], [0, 7.5]]
    assert covariance(vectors_df.limit(1), "v", 2).matrix is None
    assert covariance(vectors_df.limit(0), "v", 2).row_count == 0


def test_target_candidates_count_distinct_values_in_trailing_rows(spark):
    df = spark.range(0, 5000, 1, 1).select(
        expr("int(id = 4999) AS rare"),
        expr("greatest(id, 4000) AS late"),
        expr("id"),
        lit(1).alias("flat"),
    )
    assert find_target_candidates(df) == {"rare": 2}


@pytest.mark.parametrize(
    "numbers", [[5.0] * 3, [0.0, 0.1, 0.2, 0.3, 1.1, 1.2], [-3.0, 8.0, 8.0, 21.0]]
)
def test_histogram_edges(spark, numbers):
    bars = column_charts(compute_stats(spark, *numbers, None), ["x", "absent"])["x"]
    edges = np.histogram_bin_edges(numbers, 12)
    counts = np.histogram(numbers, np.r_[edges[:-1] - 1e-12, edges[-1]])[0]
    assert [bar.value_count for bar in bars] == counts.tolist()
    assert [bar.left_edge for bar in bars] == pytest.approx(edges[:-1])


def test_profile_skips_distinct_count_for_nested_columns(spark):
    df = spark.range(4).selectExpr(
        "array(id % 2) AS list", "id % 2 = 0 AS `is.even`", "date'2024-01-01' AS day"
    )
    profile = profile_table(TableStats(df))
    assert profile.duplicate_rows == 2
    assert [(r["family"], r["distinct_count"]) for r in profile.records()] == [
        ("other", n) for n in (None, 2, 1)
    ]


@pytest.mark.parametrize("gaps", ["id < 300", "id >= 700"])
def test_covariance_is_independent_of_null_positions(spark, gaps):
    df = spark.range(0, 1_000, 1, 3).selectExpr(
        f"IF({gaps}, NULL, 1e9D + id % 7 / 4) AS far", "id % 7 / 4 AS near"
    )
    actual = covariance(df, "array(far, near)", 2)
    assert actual.row_count == 700
    assert actual.matrix.ravel().tolist() == pytest.approx(
        [0.25 * 700 / 699] * 4, rel=1e-8
    )


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_duplicate_row_count_is_exact(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    df = spark.range(8).selectExpr(
        "IF(id = 0, -0.0D, 0.0D) AS zero", "array(id % 3) AS nested", "id > 5 AS late"
    )
    assert TableStats(df).duplicate_rows() == 3
