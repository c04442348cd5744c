"""Validate each upload's user-defined stages and steps before execution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from prepspark.functions.requests import (
    COLUMN_STRATEGIES,
    NUMERIC_ONLY_STRATEGIES,
    STAGES,
    requested_stages,
)
from prepspark.operators.skew import KeySalting
from prepspark.sources.scratch import materialize
from prepspark.uploads.datasets import UPLOAD_KEYS, Datasets

OK = "ok"


def _matches_stage_strategy_sql(pairs: Iterable[tuple[str, str]]) -> str:
    predicate = " OR ".join(
        f"(stage = '{stage}' AND strategy = '{strategy}')"
        for stage, strategy in sorted(pairs)
    )
    return f"coalesce({predicate}, false)"


IS_KNOWN_STRATEGY = _matches_stage_strategy_sql(
    (stage, name) for stage, names in COLUMN_STRATEGIES.items() for name in names
)
IS_NUMERIC_STRATEGY = _matches_stage_strategy_sql(NUMERIC_ONLY_STRATEGIES)


def parse_stage_orders(uploads: DataFrame) -> DataFrame:
    """Parse each upload's `stages`. An unparseable request sets `fallback` and gets all stages in the default order."""
    parsed = uploads.select(
        "upload_id", requested_stages("requested_stages").alias("stages")
    )
    stages = coalesce("stages", lit(list(STAGES))).alias("stages")
    return parsed.select("upload_id", stages, col("stages").isNull().alias("fallback"))


def validate_steps(steps: DataFrame, datasets: Datasets) -> DataFrame:
    """Return every step with its `verdict` and the `column_no` of the first column whose name matches exactly.

    The last step for a stage and column supersedes earlier ones. Types are checked against the file as loaded.
    """
    salting = KeySalting.measure(steps, UPLOAD_KEYS)
    column_keys = ["upload_id", "column_name"]
    step_keys = ["upload_id", "stage", "column_name"]
    existing_datasets = datasets.columns.filter("column_no = 1").selectExpr(
        "upload_id", "true AS has_dataset"
    )
    columns_by_name = datasets.columns.groupBy(*column_keys).agg(
        expr("min(column_no) AS column_no"),
        expr("min_by(is_numeric, column_no) AS is_numeric"),
    )
    # Filter to known stages and columns first, because a hot upload's lookup rows are replicated to every salt bucket.
    known_stage_steps = steps.filter(col("stage").isin(*COLUMN_STRATEGIES))
    latest_steps = (
        known_stage_steps.groupBy(*step_keys)
        .agg(F.max("step_id").alias("last_step_id"))
        .join(columns_by_name, column_keys)
    )
    enriched_steps = salting.join(
        steps, existing_datasets, UPLOAD_KEYS, "left", salt="step_id"
    )
    enriched_steps = salting.join(
        enriched_steps, latest_steps, step_keys, "left", salt="step_id"
    )
    verdict_sql = f"""CASE
        WHEN has_dataset IS NULL THEN 'no_dataset'
        WHEN (stage IN {tuple(COLUMN_STRATEGIES)}) IS NOT TRUE THEN 'unknown_stage'
        WHEN column_no IS NULL THEN 'unknown_column'
        WHEN step_id < last_step_id THEN 'superseded'
        WHEN NOT {IS_KNOWN_STRATEGY} THEN 'unknown_strategy'
        WHEN {IS_NUMERIC_STRATEGY} AND NOT is_numeric THEN 'wrong_type'
        ELSE '{OK}'
    END"""
    return enriched_steps.selectExpr(
        *steps.columns, "column_no", "is_numeric", f"{verdict_sql} AS verdict"
    )


def accepted_steps(steps: DataFrame, datasets: Datasets, stage: str) -> DataFrame:
    """Materialize the valid steps for one stage, at most one per column."""
    validated = validate_steps(steps.filter(col("stage") == stage), datasets)
    accepted = validated.filter(col("verdict") == OK).withColumn(
        "has_numbers", col("is_numeric")
    )
    return materialize(accepted, "accepted-steps")
