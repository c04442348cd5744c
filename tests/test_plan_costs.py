"""Tests that rule-based stages share scans and fit the same steps as when each computes its own statistics."""

from __future__ import annotations

import math

import numpy as np
import pytest

from prepspark import AUTO, Plan
from prepspark.functions.families import nullify_non_finite
from prepspark.operators.imputation import Fill
from prepspark.operators.statistics import TableStats
from prepspark.operators.steps import FittedStage
from prepspark.plans.runner import run_plan
from prepspark.plans.stages import run_stage
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_small_table
from tests.support import run_with_stage_metrics

RULE_BASED_PLAN = Plan(
    {"imputation": AUTO, "outlier": AUTO},
    objective="regression",
    target="y",
    identifiers=["id"],
)


def test_imputation_and_outlier_rules_share_scans(spark):
    num_rows = 20_000
    columns = (
        "IF(id % 9 = 0, NULL, sin(id)) AS even",
        "IF(id % 4 = 0, NULL, tan(id)) AS wild",
        "cos(id) AS y",
    )
    df = materialize(spark.range(num_rows).selectExpr("id", *columns), "readings")

    run, stages = run_with_stage_metrics(spark, lambda: run_plan(df, RULE_BASED_PLAN))

    assert [step.strategy for step in run.preparation.stage("imputation").steps] == [
        "mean",
        "median",
    ]
    # Two scans for null counts and all quartiles, plus one per stage for skewness and outliers.
    assert sum(stage.inputRecords() for stage in stages) == 4 * num_rows


def test_quartiles_after_imputation_require_no_scan(spark, tight_limits):
    rng = np.random.default_rng(4)
    null_counts = {"none": 0, "one": 1, "some": 60, "most": 370, "lone_value": 401}
    columns = {
        name: rng.normal(size=402 - n).round(2).tolist() + [None] * n
        for name, n in null_counts.items()
    }
    stats = TableStats(
        create_small_table(
            spark,
            zip(*columns.values()),
            ", ".join(f"`{name}` DOUBLE" for name in columns),
        )
    )
    stats.rank_for_filling(list(columns))

    for fill_value in (-9.0, -0.675, 0.0, 0.3, 9.0):
        stage = FittedStage(
            "imputation",
            tuple(Fill(name, "mean", fill_value, "double") for name in columns),
        )
        actual, stages = run_with_stage_metrics(
            spark, lambda stage=stage: stage.stats_after(stats).quartiles(list(columns))
        )

        assert not stages
        for name, values in columns.items():
            expected = np.quantile(
                [fill_value if x is None else x for x in values], [0.25, 0.5, 0.75]
            )
            assert actual[name] == pytest.approx(expected, abs=1e-15)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None)],
        [
            (1, 2.0, 1.0),
            (1, 2.0, 1.0),
            (None, math.nan, 0.0),
            (3, math.inf, 2.0),
            (4, -1.0, 3.0),
            (5, 90.0, 4.0),
        ],
        [
            (1, 1.0, None),
            (2, None, 2.0),
            (3, 4.0, 3.0),
            (4, 5.0, 3.0),
            (5, 70.0, -math.inf),
            (6, 9.0, 1.0),
        ],
    ],
    ids=["empty", "only_nulls", "repeats_and_gaps", "unlabelled"],
)
def test_shared_scans_match_standalone_stages_on_edge_cases(spark, rows):
    df = create_small_table(spark, rows, "id BIGINT, x DOUBLE, y DOUBLE")

    run = run_plan(df, RULE_BASED_PLAN)

    assert run.source.row_count() == len(rows)
    stage_df = nullify_non_finite(df)
    for outcome in run.outcomes:
        standalone = run_stage(outcome.fitted.name, TableStats(stage_df), run.plan)
        assert outcome.fitted == standalone.fitted
        assert outcome.before.quartiles(
            stage_df.columns
        ) == standalone.before.quartiles(stage_df.columns)
        stage_df = standalone.after.df
