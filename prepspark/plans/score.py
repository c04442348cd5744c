"""Compute data quality scores for a run, before and after preprocessing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from prepspark.functions import quality
from prepspark.functions.families import numeric_columns
from prepspark.functions.sql import array, double, text
from prepspark.operators.statistics import TableStats
from prepspark.plans.runner import COMPLETED, Run
from prepspark.plans.stages import class_balance
from prepspark.session import run_concurrently
from prepspark.sources.tables import create_small_table

# Bonus points for a completed outlier or sampling stage, and the minimum readiness score once either
# encoding or scaling has completed.
OUTLIER_BONUS = 8
BALANCE_BONUS = 10
PARTIAL_READINESS_SCORE = 20


def score_run(run: Run) -> DataFrame:
    """Return `score_before`, `score_after` and `improvement` for each quality dimension and a graded total.

    Completeness is measured on the output, relative to the input cell count. The other dimensions award
    fixed points for completed stages; use `measure_quality` for scores computed from the data.
    """
    scores = _dimension_scores_sql(run)
    scores["total"] = tuple(
        quality.total(*phase_scores) for phase_scores in zip(*scores.values())
    )
    rows_sql = array(
        f"struct({text(name)} AS dimension, {before} AS score_before, {after} AS score_after)"
        for name, (before, after) in scores.items()
    )
    return run.data.sparkSession.sql(f"SELECT inline({rows_sql})").selectExpr(
        "*",
        f"CAST(score_after - score_before AS {quality.SCORE_TYPE}) AS improvement",
        f"IF(dimension = 'total', {quality.grade('score_before')}, NULL) AS grade_before",
        f"IF(dimension = 'total', {quality.grade('score_after')}, NULL) AS grade_after",
    )


def measure_quality(phases: Mapping[str, TableStats]) -> DataFrame:
    """Compute completeness and outlier health of the numeric columns per phase, using each phase's own bounds."""

    def count_defects(phase: str, stats: TableStats) -> tuple:
        distributions = stats.distributions(numeric_columns(stats.df)).values()
        row_count = stats.row_count()
        missing = sum(row_count - dist.moments.count for dist in distributions)
        return (
            phase,
            row_count,
            row_count * len(distributions),
            missing,
            sum(dist.out_of_bounds for dist in distributions),
        )

    spark = next(iter(phases.values())).df.sparkSession
    counts = run_concurrently(
        spark,
        *(partial(count_defects, phase, stats) for phase, stats in phases.items()),
    )
    schema = "phase STRING, row_count BIGINT, cells BIGINT, missing_cells BIGINT, outliers BIGINT"
    return create_small_table(spark, counts, schema).selectExpr(
        "phase",
        "missing_cells",
        "outliers",
        f"{quality.defect_rate_score('missing_cells', 'cells')} AS completeness",
        f"{quality.defect_rate_score('outliers', 'row_count')} AS outlier_health",
    )


def _dimension_scores_sql(run: Run) -> dict[str, tuple[str, str]]:
    """Build the SQL expressions for each dimension's before and after scores."""
    reports, outlier_count, imbalance_ratio = run_concurrently(
        run.data.sparkSession,
        lambda: run.reports,
        partial(count_outliers, run),
        partial(_imbalance_ratio, run),
    )
    completed = {report.stage for report in reports if report.status == COMPLETED}
    input_shape = run.input_shape
    cell_count = f"{input_shape.row_count * input_shape.column_count}L"
    health = quality.defect_rate_score(f"{outlier_count}L", f"{input_shape.row_count}L")
    readiness = quality.readiness_score(
        str(input_shape.text_count), str(input_shape.numeric_count)
    )
    balance = quality.balance_score(double(imbalance_ratio))

    required = {
        stage
        for stage, n in (
            ("encoding", input_shape.text_count),
            ("transformation", input_shape.numeric_count),
        )
        if n
    }
    min_readiness = (
        quality.MAX_SCORE
        if required <= completed
        else PARTIAL_READINESS_SCORE if required & completed else 0
    )
    return {
        "completeness": tuple(
            quality.defect_rate_score(f"{s.missing_cells}L", cell_count)
            for s in (input_shape, run.final_shape)
        ),
        "outlier_health": (
            health,
            quality.apply_bonus(health, OUTLIER_BONUS if "outlier" in completed else 0),
        ),
        "feature_readiness": (
            readiness,
            quality.apply_score_floor(readiness, min_readiness),
        ),
        "balance": (
            balance,
            quality.apply_bonus(
                balance, BALANCE_BONUS if "sampling" in completed else 0
            ),
        ),
    }


def count_outliers(run: Run) -> int:
    """Count outliers in the outlier stage's input, or in the run's input if there was no such stage."""
    outcome = run.outcome("outlier")
    stats = outcome.before if outcome else run.source
    return sum(
        dist.outliers
        for dist in stats.distributions(numeric_columns(stats.df)).values()
    )


def _imbalance_ratio(run: Run) -> float | None:
    outcome = run.outcome("sampling")
    balance = outcome.balance if outcome else class_balance(run.source.df, run.plan)
    return balance and balance.imbalance_ratio
