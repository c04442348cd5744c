"""Rules for target detection, stage skipping and class balancing, applied to all uploads at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepspark.functions.requests import CLASSIFICATION, REGRESSION, column_mentions
from prepspark.operators.classes import IMBALANCE_THRESHOLD
from prepspark.plans.rules import Rules
from prepspark.uploads.datasets import UPLOAD_KEYS, Datasets
from prepspark.uploads.profile import (
    IS_TARGET_CANDIDATE,
    compute_class_stats,
    profile_columns,
)


def tasks(uploads: DataFrame) -> DataFrame:
    """Derive `is_classification` and `is_regression` from each upload's learning objective. Both can be true."""
    return uploads.select(
        "upload_id",
        column_mentions("learning_objective", CLASSIFICATION).alias(
            "is_classification"
        ),
        column_mentions("learning_objective", REGRESSION).alias("is_regression"),
    )


def detect_targets(
    uploads: DataFrame, datasets: Datasets, classes_only: bool = False
) -> DataFrame:
    """Detect each dataset's target column and record the matching rule in `chosen_by`.

    The first matching rule takes precedence. `classes_only` disables the rule for regression targets.
    """
    return choose_targets(uploads, compute_class_stats(datasets), classes_only)


def choose_targets(
    uploads: DataFrame, class_stats: DataFrame, classes_only: bool = False
) -> DataFrame:
    """Choose target columns as in `detect_targets`, using the precomputed output of `compute_class_stats`."""
    column_struct = "struct(column_no, column_name, is_numeric, distinct_count, imbalance_ratio, row_count)"
    rule_exprs = {
        "binary": f"min(IF(is_classification AND distinct_count = 2, {column_struct}, NULL))",
        "last_numeric": f"max(IF(is_regression AND is_numeric, {column_struct}, NULL))",
        "first_candidate": f"min(IF({IS_TARGET_CANDIDATE}, {column_struct}, NULL))",
        "last_column": f"max({column_struct})",
    }
    if classes_only:
        del rule_exprs["last_numeric"]
    chosen_by = " ".join(
        f"WHEN {expr} IS NOT NULL THEN '{rule}'" for rule, expr in rule_exprs.items()
    )
    columns_df = class_stats.join(tasks(uploads), UPLOAD_KEYS)
    targets = columns_df.groupBy("upload_id", "is_regression").agg(
        F.expr(f"coalesce({', '.join(rule_exprs.values())}) AS target"),
        F.expr(f"CASE {chosen_by} END AS chosen_by"),
    )
    return targets.select("upload_id", "is_regression", "target.*", "chosen_by")


def sampling_strategy_sql(rules: Rules) -> str:
    """Build SQL that chooses a balancing strategy from `is_regression`, `imbalance_ratio` and `row_count`."""
    return f"""CASE
        WHEN is_regression OR imbalance_ratio IS NULL THEN 'skipped'
        WHEN imbalance_ratio <= {IMBALANCE_THRESHOLD} THEN 'none'
        WHEN row_count < {rules.smote_from_rows} THEN 'oversample'
        ELSE 'smote'
    END"""


def recommend_sampling(
    uploads: DataFrame, datasets: Datasets, rules: Rules = Rules()
) -> DataFrame:
    """Return each dataset's class column, imbalance ratio and recommended balancing strategy."""
    targets = detect_targets(uploads, datasets, classes_only=True)
    strategy = f"{sampling_strategy_sql(rules)} AS strategy"
    return targets.selectExpr(
        "upload_id", "column_no AS target_no", "imbalance_ratio", strategy
    )


def get_stage_skip_reasons(
    uploads: DataFrame, datasets: Datasets, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per dataset and stage, with a `skip_reason` if the stage is not needed."""
    grouped_profiles = profile_columns(datasets).groupBy(*UPLOAD_KEYS)
    skip_flags_df = grouped_profiles.agg(
        F.expr("sum(missing_count) = 0 AS no_missing"),
        F.expr("coalesce(sum(outlier_count), 0) = 0 AS no_outliers"),
        F.expr("every(is_numeric) AS no_categorical"),
        F.expr("NOT any(is_numeric) AS no_numerical"),
        F.expr(f"count(*) < {rules.reduce_from_columns} AS few_columns"),
    ).join(tasks(uploads).withColumnRenamed("is_regression", "regression"), UPLOAD_KEYS)
    reasons = {
        "imputation": "no_missing",
        "outlier": "no_outliers",
        "encoding": "no_categorical",
        "transformation": "no_numerical",
        "dimensionality": "few_columns",
        "sampling": "regression",
    }
    stack_args = ", ".join(
        f"'{stage}', IF({reason}, '{reason}', NULL)"
        for stage, reason in reasons.items()
    )
    return skip_flags_df.selectExpr(
        "upload_id", f"stack({len(reasons)}, {stack_args}) AS (stage, skip_reason)"
    )
