from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from prepspark import Plan, run_plan
from prepspark.operators import sampling
from prepspark.operators.classes import ClassBalance
from prepspark.operators.neighbours import nearest_neighbours
from prepspark.operators.skew import COPY_NO, KeySalting, repeat_rows
from prepspark.operators.smote import INTERPOLATION_FACTOR, smote
from prepspark.plans.score import score_run
from prepspark.sources.tables import create_small_table
from tests import brute_force
from tests.support import assert_same_rows, count_shuffled_rows

SAMPLERS = {
    "oversample": lambda df, balance, seed: sampling.oversample(
        df, balance, "id", seed
    ),
    "undersample": lambda df, balance, seed: sampling.mark_undersample(
        df, balance, "id", seed
    ),
    "even": lambda df, balance, seed: sampling.mark_balanced_sample(
        df, balance, "id", seed
    ),
    "smote": lambda df, balance, seed: smote(df, ["x"], "label", "id", seed).rows,
    "shuffle": lambda df, balance, seed: sampling.shuffle(df, "id", "row_no", seed),
}


def create_imbalanced_df(spark, num_rows: int = 200):
    label_expr = "CASE WHEN id % 10 = 0 THEN 'b' WHEN id > 1 THEN 'a' END AS label"
    return spark.range(num_rows).selectExpr("id", label_expr, "sin(id) AS x")


@pytest.mark.parametrize("name", SAMPLERS)
def test_sampling_depends_on_seed_but_not_partitioning(spark, name):
    df = create_imbalanced_df(spark)
    balance = ClassBalance.measure(df, "label")

    def collect_sample(input_df, seed):
        return sorted(map(str, SAMPLERS[name](input_df, balance, seed).collect()))

    baseline = collect_sample(df.coalesce(1), 42)
    assert baseline == collect_sample(
        df.repartition(7, "x").sortWithinPartitions(desc("id")), 42
    )
    assert baseline != collect_sample(df, 43)


@pytest.mark.parametrize("name", SAMPLERS)
@pytest.mark.parametrize("rows", ["false", "label IS NULL", "label = 'a'"])
def test_row_count_is_unchanged_with_fewer_than_two_classes(spark, name, rows):
    df = create_imbalanced_df(spark, 20).where(rows)
    assert (
        len(SAMPLERS[name](df, ClassBalance.measure(df, "label"), 42).collect())
        == df.count()
    )


def test_oversample_copy_count_variance_matches_independent_draws(spark):
    df = create_imbalanced_df(spark, 20_000)
    balanced_df = sampling.oversample(df, ClassBalance.measure(df, "label"), "id")
    extra_copies = (
        balanced_df.where("label = 'b'").groupBy("id").count().toPandas()["count"] - 1
    )
    assert extra_copies.var() == pytest.approx(extra_copies.mean(), rel=0.15)


def test_undersample_is_evenly_distributed_across_ids(spark):
    df = create_imbalanced_df(spark, 20_000)
    sampled_df = sampling.filter_sampled_rows(
        sampling.mark_undersample(df, ClassBalance.measure(df, "label"), "id")
    )
    ids = sampled_df.where("label = 'a'").toPandas().id
    assert len(ids) == 2000
    assert abs((ids < 10_000).mean() - 0.5) < 0.04


def test_class_size_ties_resolve_to_lowest_label(spark):
    balance = ClassBalance.measure(
        create_small_table(spark, zip("ddbbcaZ"), "label STRING"), "label"
    )
    assert (balance.minority, balance.majority, balance.imbalance_ratio) == (
        "Z",
        "b",
        2,
    )


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_high_cardinality_target_is_counted_balanced_and_scored(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    df = spark.range(23_000).selectExpr("id", "least(id DIV 2, 10000) AS label")
    run = run_plan(
        df,
        Plan(
            {"sampling": {"strategy": "undersample_all"}}, target="label", row_key="id"
        ),
    )
    balance = run.outcome("sampling").balance
    assert (
        balance.class_count,
        balance.smallest,
        balance.largest,
        balance.majority,
    ) == (10_001, 2, 3_000, 10_000)
    assert run.data.groupBy("label").count().groupBy("count").count().collect() == [
        (2, 10_001)
    ]
    assert score_run(run).where("dimension = 'balance'").first().score_before == 6


def test_smote_oversamples_thousands_of_classes(spark):
    df = spark.range(4_005).selectExpr(
        "id", "IF(id < 4, id, least(id DIV 2 + 2, 2002)) AS label", "id AS x"
    )
    result = smote(df, ["x"], "label", "id")
    assert sorted(
        result.rows.groupBy("label").count().groupBy("count").count().collect()
    ) == [(1, 4), (5, 1_999)]
    assert len(result.warnings()) == 4


def test_all_skewed_keys_are_treated_as_hot_regardless_of_key_count(
    spark, tight_limits
):
    df = spark.range(1_000).selectExpr("IF(id < 900, id % 30, id) AS key")
    salting = KeySalting.measure(df, ["key"])
    assert salting.lanes.count() < 30
    assert [split_df.count() for split_df in salting.split(df)] == [100, 900]


def test_row_keys_are_unique_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr("least(id, 200) AS x", "string(NULL) AS gap")
    keyed_rows = sorted(sampling.with_row_key(df).collect())
    assert len({row[sampling.ROW_KEY] for row in keyed_rows}) == 300
    assert keyed_rows == sorted(sampling.with_row_key(df.repartition(5)).collect())


def test_smote_keeps_rows_with_nulls_without_interpolating_them(spark):
    df = create_imbalanced_df(spark, 60).withColumn(
        "x", expr("IF(id IN (0, 10), NULL, x)")
    )
    minority_pdf = smote(df, ["x"], "label", "id").rows.where("label = 'b'").toPandas()
    assert len(minority_pdf) == 53
    assert (
        minority_pdf.x.isna().sum() == 2
        and minority_pdf[minority_pdf[INTERPOLATION_FACTOR].notna()].x.notna().all()
    )


def test_repeat_rows_distributes_copies_of_one_row_across_partitions(spark):
    copies_df = repeat_rows(
        spark.range(2).selectExpr("id", "id * 1000000 AS times"), "times", ["id"]
    )
    assert tuple(
        copies_df.selectExpr(f"count(DISTINCT {COPY_NO})", f"max({COPY_NO})").first()
    ) == (1_000_000, 999_999)
    assert (
        max(
            row["count"]
            for row in copies_df.groupBy(spark_partition_id()).count().collect()
        )
        < 600_000
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, tight_limits):
    skewed_df = spark.range(0, 900, 1, 12).selectExpr("IF(id % 3 = 0, id, 0) AS key")
    lookup_df = spark.range(600).selectExpr("id AS key", "id + 1 AS found")
    joined_df = KeySalting.measure(skewed_df, ["key"]).join(
        skewed_df, lookup_df, ["key"], "left"
    )
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        joined_df.select("key", spark_partition_id())
        .where("key = 0")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("layout", ["clusters", "lattice", "far_from_origin"])
def test_neighbours_are_exact_across_cells(spark, tight_limits, layout):
    rng = np.random.default_rng(5)
    points = {
        "clusters": np.r_[
            rng.normal(size=(390, 6)) + 8 * rng.integers(3, size=(390, 1)),
            1e6 * rng.random((10, 6)),
        ],
        "lattice": rng.integers(5, size=(400, 3)).astype(float)
        * (rng.random((400, 1)) < 0.7),
        "far_from_origin": 1e9 + rng.random((400, 2)) / 1e3,
    }[layout]
    pdf = pd.DataFrame(points, index=rng.permutation(400))
    rows = [
        (int(row_id), 0, vector) for row_id, vector in zip(pdf.index, points.tolist())
    ]
    df = create_small_table(spark, rows, "id BIGINT, label INT, vector ARRAY<DOUBLE>")

    actual = nearest_neighbours(df.withColumn("wanted", lit(True))).collect()

    expected = [
        (row_id, 0, rank, neighbour_id, distance)
        for row_id, neighbours in brute_force.neighbours(pdf).items()
        for rank, (distance, neighbour_id) in enumerate(neighbours, 1)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_search_is_exact_without_row_replication_when_class_fits_one_task(spark):
    points = np.random.default_rng(3).integers(0, 4, size=(10_000, 32)).astype(float)
    rows = [(row_id, 0, vector) for row_id, vector in enumerate(points.tolist())]
    df = create_small_table(spark, rows, "id BIGINT, label INT, vector ARRAY<DOUBLE>")

    result_df = nearest_neighbours(df.withColumn("wanted", lit(True)))

    # Each point is shuffled once as a candidate and once as a query, plus five result rows.
    assert count_shuffled_rows(result_df) <= 7 * len(points)
    neighbours = (
        result_df.toPandas()
        .sort_values(["id", "place"])
        .neighbour_id.to_numpy()
        .reshape(len(points), 5)
    )
    for row_id in range(0, len(points), 20):
        ids_by_distance = np.argsort(
            np.square(points - points[row_id]).sum(axis=1), kind="stable"
        )
        assert neighbours[row_id].tolist() == ids_by_distance[1:6].tolist()
