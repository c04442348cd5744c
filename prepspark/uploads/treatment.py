"""Column preprocessing stages for all pending uploads, using user-defined steps or else the default rules."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from prepspark.functions.rounding import ratio_sql
from prepspark.operators.grouped import FITTED_STATISTICS
from prepspark.plans.rules import Rules
from prepspark.sources.scratch import materialize
from prepspark.uploads.datasets import COLUMN_KEYS, UPLOAD_KEYS, UploadTables
from prepspark.uploads.layouts import (
    DERIVED,
    FEATURE,
    SPARED,
    TARGET,
    StageResult,
    reorder_columns,
)
from prepspark.uploads.steps import BOUND_COLUMNS, PRECOMPUTED_FIT, StagePass
from prepspark.uploads.validation import IS_NUMERIC_STRATEGY, OK

ACTION_COLUMNS = [
    "upload_id",
    "stage",
    "step_id",
    "origin",
    "column_name",
    "strategy",
    "verdict",
]
_SKIP_REASON = f"""CASE
    WHEN bool_or(verdict = '{OK}') THEN NULL
    WHEN count(verdict) > 0 THEN 'All of its steps were refused'
    WHEN stage = 'imputation' THEN 'No feature has gaps to treat'
    WHEN stage = 'outlier' THEN 'No feature has outliers to treat'
    WHEN stage = 'encoding' THEN 'There is no text column to encode'
    ELSE 'There is no numeric feature to scale'
END"""


@dataclass(frozen=True)
class UploadPreprocessor(StageResult):
    """`actions` holds every step with its verdict and fitted values; `categories` holds the fitted encoders."""

    actions: DataFrame
    categories: DataFrame | None


def rule_strategy_sql(rules: Rules) -> str:
    """Build SQL that picks a column's strategy for a `stage` from `compute_column_stats`; null if none is needed."""
    missing_pct = ratio_sql("100 * missing_count", "row_count", 2)
    outlier_pct = ratio_sql("100 * outlier_count", "row_count - missing_count", 2)
    return f"""CASE
        WHEN role = '{SPARED}' THEN NULL
        WHEN stage = 'imputation' THEN CASE
            WHEN missing_count = 0 THEN NULL
            WHEN role = '{TARGET}' THEN 'drop_rows'
            WHEN {missing_pct} > {rules.drop_column_above_pct} THEN 'drop_column'
            WHEN NOT is_numeric THEN IF({missing_pct} > {rules.constant_above_pct}, 'constant', 'mode')
            ELSE IF(outlier_count > 0 OR abs(skewness) > {rules.skew_limit}, 'median', 'mean')
        END
        WHEN stage = 'encoding' THEN CASE
            WHEN is_numeric THEN NULL
            WHEN role = '{TARGET}' THEN 'label'
            WHEN 100 * distinct_count > {rules.free_text_above_pct} * row_count THEN 'drop'
            WHEN distinct_count <= {rules.label_up_to} THEN 'label'
            ELSE IF(distinct_count <= {rules.onehot_up_to}, 'onehot', 'frequency')
        END
        WHEN NOT is_numeric OR role <> '{FEATURE}' OR stage = 'outlier' AND outlier_count = 0 THEN NULL
        WHEN is_indicator IS NOT FALSE THEN 'keep'
        WHEN stage = 'outlier' AND {outlier_pct} > {rules.winsorize_above_pct} THEN 'winsorize'
        WHEN stage = 'outlier' AND {outlier_pct} < {rules.drop_rows_below_pct} THEN 'drop_rows'
        WHEN skewness > {rules.skew_limit} THEN 'log_transform'
        WHEN stage = 'outlier' THEN 'winsorize'
        ELSE IF(outlier_count > 0, 'robust_scaler', 'standard_scaler')
    END"""


def treat_columns(
    tables: UploadTables,
    figures: DataFrame,
    pending: DataFrame,
    chosen: DataFrame,
    stages: Collection[str],
    rules: Rules,
) -> UploadPreprocessor:
    """Run each upload's `stage` from `pending`. `chosen` holds the user-defined steps, with the column as `origin`.

    Column types are checked at the start of the stage, so a text column can be scaled once it is encoded.
    """
    column_stats = figures.join(pending.select("upload_id", "stage"), UPLOAD_KEYS)
    user_steps = chosen.join(pending, ["upload_id", "stage"], "left_semi").drop(
        "verdict"
    )
    verdict_sql = f"""CASE
        WHEN column_no IS NULL THEN 'column_removed'
        WHEN {IS_NUMERIC_STRATEGY} AND NOT is_numeric THEN 'wrong_type'
        ELSE '{OK}'
    END"""
    user_steps_with_stats = user_steps.join(
        column_stats.drop("stage", "column_name"), ["upload_id", "origin"], "left"
    )
    rule_steps = column_stats.join(user_steps, UPLOAD_KEYS, "left_anti").withColumn(
        "strategy", expr(rule_strategy_sql(rules))
    )
    steps = user_steps_with_stats.unionByName(
        rule_steps.filter("strategy IS NOT NULL"), allowMissingColumns=True
    )
    # Rule-based steps have no step_id, so order them by column, with row-dropping steps first.
    step_order = expr(
        f"coalesce(step_id, IF(strategy = 'drop_rows', 0, {2**32}) + column_no)"
    )
    may_drop_rows = expr(
        f"verdict = '{OK}' AND strategy = 'drop_rows' AND (stage = 'outlier' OR missing_count > 0)"
    )
    first_drop_order = F.min(when(may_drop_rows, step_order)).over(
        Window.partitionBy(*UPLOAD_KEYS)
    )
    precomputed_fit = when(
        first_drop_order.isNull() | (step_order < first_drop_order),
        expr(PRECOMPUTED_FIT),
    )
    steps = steps.withColumn("verdict", expr(verdict_sql)).withColumn(
        "known", precomputed_fit
    )
    steps = materialize(
        steps.select(*ACTION_COLUMNS, "column_no", "is_numeric", "q1", "q3", "known"),
        "steps",
    )

    valid_steps = steps.filter(col("verdict") == OK).withColumns(
        {"step_id": step_order, "has_numbers": col("is_numeric")}
    )
    stage_pass = StagePass(tables, tables.rows, valid_steps, stages)
    onehot_last_order = ["code IS NOT NULL", "source_no", "code"]
    rows, layout = reorder_columns(
        partial(stage_pass.rows, "inner"),
        _get_output_columns(figures, stage_pass),
        *onehot_last_order,
    )

    verdicts = pending.join(
        steps.select("upload_id", "verdict", "step_id"), UPLOAD_KEYS, "left"
    ).groupBy("upload_id", "stage")
    outcomes = verdicts.agg(
        expr("IF(count(step_id) > 0, 'own_steps', 'rules') AS strategy"),
        expr(f"{_SKIP_REASON} AS skip_reason"),
    )
    fitted_params = stage_pass.steps.select(
        *COLUMN_KEYS, "fill", *BOUND_COLUMNS, *FITTED_STATISTICS
    )
    actions = steps.select(*ACTION_COLUMNS, "column_no").join(
        fitted_params, COLUMN_KEYS, "left"
    )
    encoders = (
        None
        if stage_pass.mappings is None
        else stage_pass.mappings.filter("code IS NOT NULL").drop("word", "x")
    )
    return UploadPreprocessor(outcomes, rows, layout, actions, encoders)


def _get_output_columns(figures: DataFrame, stage_pass: StagePass) -> DataFrame:
    """Return the retained columns plus an indicator column for each one-hot encoded category."""
    columns = figures.join(stage_pass.steps, UPLOAD_KEYS, "left_semi").join(
        stage_pass.steps.select(*COLUMN_KEYS, "strategy"), COLUMN_KEYS, "left"
    )
    retained_columns = columns.filter(
        "(strategy IN ('drop', 'drop_column', 'onehot')) IS NOT TRUE"
    ).selectExpr(
        "upload_id",
        "column_no AS source_no",
        "column_name",
        "origin",
        f"IF(role = '{FEATURE}' AND strategy IN ('label', 'frequency'), '{DERIVED}', role) AS role",
        "bigint(NULL) AS code",
    )
    if stage_pass.mappings is None:
        return retained_columns
    onehot_columns = stage_pass.mappings.filter("code IS NOT NULL").join(
        columns.filter("strategy = 'onehot'"), COLUMN_KEYS
    )
    return retained_columns.union(
        onehot_columns.selectExpr(
            *COLUMN_KEYS,
            "concat(column_name, '_', category)",
            "NULL",
            f"'{DERIVED}'",
            "code",
        )
    )
