"""Unit tests for individual stages using hand-written input rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from prepspark import ConvergenceError, InputError, PlanError
from prepspark.operators.encoding import encode, fit_encoding
from prepspark.operators.imputation import fit_imputation, impute
from prepspark.operators.outliers import treat_outliers
from prepspark.operators.pca import fit_projection, fit_iterative_pca
from prepspark.operators.scaling import scale
from prepspark.operators.selection import fit_selection
from prepspark.operators.statistics import TableStats
from prepspark.sources.tables import create_small_table
from tests.support import physical_plan, values


def create_column_df(spark, data_type: str, *column_values):
    return create_small_table(spark, enumerate(column_values), f"id INT, x {data_type}")


@pytest.mark.parametrize(
    ("data_type", "low", "high"),
    [
        ("STRING", "Z'\\", "a"),
        ("STRING", "\uffee", "\U0001f3d4"),
        ("BIGINT", 2**60 + 1, 2**62),
        ("INT", 9, 10),
        ("DOUBLE", 0.1 + 0.2, 1e22),
        ("DECIMAL(6,2)", Decimal("9.50"), Decimal("10.25")),
        ("BOOLEAN", False, True),
        ("DATE", date(2020, 2, 29), date(2021, 1, 1)),
        ("TIMESTAMP_NTZ", datetime(2020, 1, 1, 0, 0, 0, 7), datetime(2021, 1, 1)),
    ],
)
def test_mode_ties_resolve_to_smallest_value_in_native_type(
    spark, data_type, low, high
):
    df = create_column_df(spark, data_type, high, low, None, None)
    imputed_df = impute(df, {"x": "mode"})
    assert values(imputed_df, "x") == [high, low, low, low]
    assert imputed_df.dtypes == df.dtypes


def test_imputation_excludes_rows_dropped_by_earlier_steps(spark):
    df = create_small_table(
        spark, [(0, 100.0, None), (1, 2.0, 1), (2, None, 1)], "id INT, x DOUBLE, y INT"
    )
    assert values(impute(df, {"x": "mean", "y": "drop_rows"}), "x") == [2, 51]
    assert values(impute(df, {"y": "drop_rows", "x": "mean"}), "x") == [2, 2]


@pytest.mark.parametrize("strategy", ["mean", "median", "mode"])
def test_all_null_column_stays_null(spark, strategy):
    assert values(
        impute(create_column_df(spark, "INT", None, None), {"x": strategy}), "x"
    ) == [None, None]


def test_all_null_column_uses_configured_default(spark):
    df = create_column_df(spark, "INT", None)
    assert values(
        fit_imputation(TableStats(df), {"x": "median"}, empty_fill=0.0).apply(df), "x"
    ) == [0]


def test_winsorize_preserves_nulls_and_drop_rows_removes_them(spark):
    df = create_column_df(spark, "INT", 1, 2, 3, 4, 100, None)
    assert values(treat_outliers(df, {"x": "winsorize"}), "x") == [1, 2, 3, 4, 7, None]
    assert values(treat_outliers(df, {"x": "drop_rows"}), "x") == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("cells", "shifted"), [((2, 5), (2, 5)), ((0, 5), (1, 6)), ((-3, 5), (1, 9))]
)
def test_log_transform_shifts_columns_with_non_positive_values(spark, cells, shifted):
    actual = values(
        scale(create_column_df(spark, "INT", *cells), {"x": "log_transform"}), "x"
    )
    assert actual == pytest.approx([math.log(value) for value in shifted])


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (
            "standard_scaler",
            [-4 / math.sqrt(14), -1 / math.sqrt(14), 5 / math.sqrt(14)],
        ),
        ("minmax_scaler", [0, 1 / 3, 1]),
        ("robust_scaler", [-2 / 3, 0, 4 / 3]),
    ],
)
def test_scalers_scale_values_and_map_constant_columns_to_zero(
    spark, strategy, expected
):
    assert values(
        scale(create_column_df(spark, "INT", 1, 2, 4), {"x": strategy}), "x"
    ) == pytest.approx(expected)
    assert values(
        scale(create_column_df(spark, "DOUBLE", 0.1, 0.1, 0.1, None), {"x": strategy}),
        "x",
    ) == [0, 0, 0, None]


def test_onehot_column_names_do_not_collide(spark):
    df = create_column_df(
        spark, "STRING", "a", "A", "a.`b", "${env:HOME}", None
    ).withColumn("x_a", lit(7))
    encoded_df = encode(df, {"x": "onehot"})
    assert encoded_df.columns == [
        "id",
        "x_a",
        "x_$ {env:HOME}",
        "x_A_2",
        "x_a_3",
        "x_a.`b",
    ]
    indicators = [list(row[2:]) for row in encoded_df.orderBy("id").collect()]
    assert indicators == [
        [0, 0, 1, 0],
        [0, 1, 0, 0],
        [0, 0, 0, 1],
        [1, 0, 0, 0],
        [0, 0, 0, 0],
    ]


def test_onehot_encodes_all_categories_of_high_cardinality_column(spark):
    encoded_df = encode(
        spark.range(1_500).selectExpr("id", "format_string('v%04d', id) AS x"),
        {"x": "onehot"},
    )
    assert encoded_df.columns == ["id", *(f"x_v{i:04d}" for i in range(1_500))]
    assert list(encoded_df.filter("id = 1234").first()[1:]) == [
        int(i == 1234) for i in range(1_500)
    ]


def test_label_encoding_uses_numeric_order_for_numbers(spark):
    df = create_column_df(spark, "DOUBLE", 10.0, 9.0, -0.0, 0.0, None)
    assert values(encode(df, {"x": "label"}), "x") == [2, 1, 0, 0, None]


def test_small_mapping_table_is_broadcast(spark):
    df = spark.range(300).selectExpr("id", "string(id) AS x")
    assert "BroadcastHashJoin" in physical_plan(encode(df, {"x": "label"}))


def test_stats_for_unencoded_columns_skip_encoding_joins(spark):
    input_stats = TableStats(spark.range(300).selectExpr("id", "string(id) AS x"))
    output_stats = fit_encoding(input_stats, {"x": "frequency"}).stats_after(
        input_stats
    )
    assert "Join" not in physical_plan(output_stats.source_of(["id"]))
    assert [
        moments.maximum for moments in output_stats.moments(["id", "x"]).values()
    ] == [299, 1 / 300]


def test_large_mapping_table_join_salts_hot_keys_and_nulls(spark, tight_limits):
    df = spark.range(0, 900, 1, 9).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS x"
    )
    stage = fit_encoding(TableStats(df), {"x": "label"})
    encoded_df = stage.apply(df)
    assert values(encoded_df, "x") == [
        code for n in range(300) for code in (0, n + 1, None)
    ]
    assert "_lane" in physical_plan(encoded_df)
    assert values(stage.apply(create_column_df(spark, "BIGINT", 4, 5)), "x") == [
        2,
        None,
    ]


def test_unsupported_strategies_are_rejected(spark):
    df = spark.range(1001).selectExpr("string(id) AS name", "array(id) AS list")
    for transform, strategies in [
        (impute, {"name": "median"}),
        (impute, {"list": "mode"}),
        (scale, {"name": "quantile"}),
        (encode, {"list": "onehot"}),
    ]:
        with pytest.raises(PlanError):
            transform(df, strategies)


def test_column_name_with_variable_substitution_is_rejected(spark):
    with pytest.raises(InputError, match="Rename"):
        impute(spark.range(1).toDF("${env:HOME}"), {"${env:HOME}": "mean"})


def test_selection_ranks_perfect_tied_and_constant_features(spark):
    df = spark.range(12).selectExpr(
        "id % 2 AS label",
        "0.1D AS flat",
        "id * 0.1D AS first",
        "id * 0.1D AS twin",
        "id % 2 * 0.1D + 0.2D AS perfect",
    )
    features = df.columns[1:]
    for regression, constant_score in ((False, None), (True, 0)):
        stage = fit_selection(df, features, "label", k=2, regression=regression)
        scores = stage.steps[0].scores
        assert (scores[0], scores[1] == scores[2], scores[3]) == (
            constant_score,
            True,
            math.inf,
        )
        assert stage.apply(df).columns == ["twin", "perfect", "label"]


def test_feature_scores_are_undefined_when_all_labels_are_unique(spark):
    df = spark.range(5).selectExpr("id", "id * 2 AS x")
    assert fit_selection(df, ["x"], "id").steps[0].scores == [None]


def test_pca_handles_zero_variance_and_rows_with_nulls(spark):
    constant_df = spark.range(3).selectExpr("id", "0.1D AS a", "2 AS b")
    assert fit_projection(constant_df, ["a", "b"])[0].apply(constant_df).columns == [
        "id"
    ]
    nulls_df = create_small_table(
        spark,
        [(0, 1.0, 5.0), (1, 3.0, 5.0), (2, None, 5.0)],
        "id INT, a DOUBLE, b DOUBLE",
    )
    assert values(fit_projection(nulls_df, ["a", "b"])[0].apply(nulls_df), "PC1") == [
        -1,
        1,
        None,
    ]


def test_iterative_pca_on_noise_converges_or_raises(spark):
    samples = np.random.default_rng(4).normal(size=(300, 200))
    df = create_small_table(spark, zip(samples.tolist()), "v ARRAY<DOUBLE>").coalesce(2)
    components, _ = fit_iterative_pca(df, "v", 200, count=3)
    assert components.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(samples.T))[:-4:-1], rel=1e-6
    )
    with pytest.raises(ConvergenceError):
        fit_iterative_pca(df, "v", 200, count=3, max_passes=2)
