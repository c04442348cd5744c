"""Measure and correct class imbalance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from prepspark.functions.families import drop_incomplete_rows
from prepspark.functions.sql import vector
from prepspark.operators.classes import ClassBalance, with_class_counts
from prepspark.operators.sampling import (
    IS_SAMPLED,
    filter_sampled_rows,
    mark_balanced_sample,
    mark_undersample,
    oversample,
    shuffle,
)
from prepspark.operators.smote import (
    INTERPOLATION_FACTOR,
    NEIGHBOUR,
    find_class_neighbours,
    smote,
)
from prepspark.plans.plan import Plan
from prepspark.plans.runner import run_plan
from prepspark.queries.columns import GAUGES
from prepspark.sources.outputs import publish_dataset
from prepspark.sources.tables import read_raw_table, read_table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and proportion of each defect class, and the degree of imbalance."""
    balance = ClassBalance.measure(read_table(spark, data_dir, "inspections"), "defect")
    return balance.report().withColumnRenamed("label", "defect")


def oversample_minority(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Oversample the minority `survived` class to the majority size, write the result and count rows per passenger."""
    passengers = read_raw_table(spark, data_dir, "passengers")
    balance = ClassBalance.measure(passengers, "survived")
    published = publish_dataset(
        oversample(passengers, balance, "passenger_id"),
        job_dir,
        before=balance.report(),
    )
    copy_counts = published.groupBy("passenger_id", "survived").agg(
        count("*").alias("copies")
    )
    return with_class_counts(copy_counts, published, "survived")


def undersample_majority(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Undersample the majority `defect` class to the minority size, write the result and flag the retained rows."""
    inspections = read_raw_table(spark, data_dir, "inspections")
    balance = ClassBalance.measure(inspections, "defect")
    return _publish_sampled_rows(
        mark_undersample(inspections, balance, "inspection_id"),
        balance,
        "inspection_id",
        job_dir,
    )


def undersample_all_classes(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write a sample with exactly the same row count per travel class, and flag the sampled passengers."""
    passengers = read_raw_table(spark, data_dir, "passengers")
    balance = ClassBalance.measure(passengers, "travel_class")
    return _publish_sampled_rows(
        mark_balanced_sample(passengers, balance, "passenger_id"),
        balance,
        "passenger_id",
        job_dir,
    )


def smote_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest same-class neighbours of each complete inspection outside the majority class."""
    inspections = _read_complete_inspections(spark, data_dir)
    balance = ClassBalance.measure(inspections, "defect")
    minority_rows = inspections.filter(~balance.is_class(balance.majority))
    neighbours = find_class_neighbours(minority_rows, GAUGES, "defect", "inspection_id")
    return neighbours.selectExpr(
        "id AS inspection_id", "place", "label AS defect", "neighbour_id", "distance"
    )


def smote_balance(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write the complete inspections with every class oversampled to the majority size using SMOTE."""
    return _publish_smote(
        _read_complete_inspections(spark, data_dir),
        GAUGES,
        "defect",
        "inspection_id",
        job_dir,
    )


def smote_after_preparation(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Impute, encode and scale the passengers, then apply SMOTE. Many rows have identical feature vectors."""
    numeric_features = ["travel_class", "age", "fare"]
    plan = Plan(
        {
            "imputation": dict.fromkeys(numeric_features, "median"),
            "encoding": {"sex": "label"},
            "transformation": dict.fromkeys(numeric_features, "robust_scaler"),
        },
        empty_fill=0.0,
    )
    passengers = drop_incomplete_rows(
        read_raw_table(spark, data_dir, "passengers"), ["survived", "sex"]
    )
    return _publish_smote(
        run_plan(passengers, plan).data,
        ["sex", *numeric_features],
        "survived",
        "passenger_id",
        job_dir,
    )


def shuffle_rows(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write the passengers in a reproducible random order, and return each passenger's row number."""
    shuffled = shuffle(
        read_raw_table(spark, data_dir, "passengers"), "passenger_id", "row_no"
    )
    return publish_dataset(shuffled, job_dir).select(
        "passenger_id", "survived", "row_no"
    )


def _read_complete_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_incomplete_rows(
        read_raw_table(spark, data_dir, "inspections"), [*GAUGES, "defect"]
    )


def _publish_sampled_rows(
    flagged: DataFrame, balance: ClassBalance, key: str, job_dir: str | None
) -> DataFrame:
    published = publish_dataset(
        filter_sampled_rows(flagged), job_dir, before=balance.report()
    )
    return with_class_counts(
        flagged.select(key, balance.target, col(IS_SAMPLED).alias("kept")),
        published,
        balance.target,
    )


def _publish_smote(
    df: DataFrame, features: Sequence[str], target: str, key: str, job_dir: str | None
) -> DataFrame:
    """Apply SMOTE and publish each row's lineage, features and target, along with class counts and warnings."""
    smote_result = smote(df.select(key, *features, target), features, target, key)
    lineage_exprs = [
        f"{INTERPOLATION_FACTOR} IS NOT NULL AS synthetic",
        f"{key} AS base_id",
        f"{NEIGHBOUR} AS neighbour_id",
        f"{INTERPOLATION_FACTOR} AS gap",
    ]
    published = publish_dataset(
        smote_result.rows.selectExpr(*lineage_exprs, *features, target),
        job_dir,
        classes=smote_result.classes,
        warnings=[{"warning": warning} for warning in smote_result.warnings()],
    )
    return published.selectExpr(
        target,
        "synthetic",
        "base_id",
        "neighbour_id",
        "gap",
        f"{vector(features)} AS features",
    )
