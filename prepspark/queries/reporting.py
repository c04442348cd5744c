"""Run reporting queries: Markdown report, quality score, action log, stage summary and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepspark.plans.jobs import prepare_table
from prepspark.plans.plan import AUTO, Plan
from prepspark.plans.runner import run_plan
from prepspark.plans.score import measure_quality, score_run
from prepspark.queries.columns import MEASURES
from prepspark.sources.outputs import publish_reports
from prepspark.sources.tables import read_raw_table, create_small_table


def run_report_document(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Run all seven stages on `passengers`, publish the Markdown report and return its sections."""
    plan = Plan(
        {
            "profiling": AUTO,
            "imputation": AUTO,
            "outlier": {"age": "winsorize", "fare": "log_transform"},
            "encoding": AUTO,
            "transformation": {"age": "standard_scaler", "fare": "standard_scaler"},
            "dimensionality": {"strategy": "select_k_best"},
            "sampling": {"strategy": "undersample"},
        },
        objective="binary classification of survival",
        target="survived",
        row_key="passenger_id",
    )
    result = prepare_table(
        read_raw_table(spark, data_dir, "passengers"),
        plan,
        job_dir,
        source="passengers",
    )
    sections = [
        (section_no, *section)
        for section_no, section in enumerate(result.sections.items(), 1)
    ]
    return create_small_table(
        spark, sections, "section_no INT, title STRING, markdown STRING"
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the data quality of `passengers` from 0 to 100 by dimension, before and after a run."""
    plan = Plan(
        {
            "imputation": {
                "age": "median",
                "fare": "median",
                "cabin": "drop_column",
                "remarks": "drop_column",
            },
            "outlier": {"age": "keep", "fare": "keep"},
            "encoding": {"sex": "label"},
            "transformation": {"age": "standard_scaler", "fare": "standard_scaler"},
            "sampling": {"strategy": "none"},
        },
        objective="binary classification",
        target="survived",
    )
    return score_run(run_plan(read_raw_table(spark, data_dir, "passengers"), plan))


def quality_score_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure missing values and outliers in `air_readings`: raw, after imputation and after outlier treatment."""
    winsorize_steps = dict.fromkeys(["temp_avg", "pressure", "rain"], "winsorize")
    log_transform_steps = dict.fromkeys(["wind_max", "pm25"], "log_transform")
    plan = Plan(
        {
            "imputation": dict.fromkeys(MEASURES, "median"),
            "outlier": winsorize_steps | log_transform_steps,
        }
    )
    run = run_plan(
        read_raw_table(spark, data_dir, "air_readings").select(*MEASURES), plan
    )
    imputed, treated = run.outcomes
    return measure_quality(
        {"raw": run.source, "imputed": imputed.after, "treated": treated.after}
    )


def action_log(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Publish and return a `passengers` audit log: fitted values and affected and remaining row counts per step."""
    plan = Plan(
        {
            "imputation": {
                "survived": "drop_rows",
                "age": "median",
                "fare": "mean",
                "port": "mode",
            },
            "outlier": {"age": "drop_rows", "fare": "winsorize"},
            "encoding": {"port": "label"},
            "transformation": {"age": "standard_scaler", "fare": "minmax_scaler"},
        }
    )
    passengers_df = read_raw_table(spark, data_dir, "passengers").select(
        "survived", "age", "fare", "port"
    )
    actions = run_plan(passengers_df, plan).action_log()
    publish_reports(spark, job_dir, actions=actions)

    def flatten_action(action: dict) -> dict:
        if action["strategy"] == "mode":
            return {**action, "params": [], "fill_text": action["figures"]["fill"]}
        return {**action, "params": list(action["figures"].values())}

    schema = """step_no INT, stage STRING, column_name STRING, strategy STRING, params ARRAY<DOUBLE>,
        fill_text STRING, affected BIGINT, rows_after BIGINT"""
    return create_small_table(spark, map(flatten_action, actions), schema)


def stage_summary(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Run all seven stages on `events` and return each stage's status and output table statistics."""
    plan = Plan(
        {
            "profiling": AUTO,
            "imputation": {"event_type": "drop_rows", "value": "drop_rows"},
            "outlier": {"value": "drop_rows"},
            "encoding": {"props": "drop", "event_type": "onehot"},
            "transformation": {"value": "standard_scaler"},
            "dimensionality": {"strategy": "none"},
            "sampling": AUTO,
        },
        objective="regression",
    )
    run = prepare_table(
        read_raw_table(spark, data_dir, "events"), plan, job_dir, with_report=False
    ).run
    schema = """stage_no INT, stage STRING, status STRING, row_count BIGINT, column_count INT, numeric_count INT,
        text_count INT, missing_cells BIGINT"""
    return create_small_table(
        spark, (report.record() for report in run.reports), schema
    )


def run_stage_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart the columns changed by the outlier, encoding and scaling stages, before and after each stage."""
    plan = Plan(
        {
            "outlier": {"age": "drop_rows", "fare": "log_transform"},
            "encoding": {"sex": "label", "port": "frequency"},
            "transformation": {"age": "minmax_scaler", "fare": "standard_scaler"},
        }
    )
    bars = run_plan(read_raw_table(spark, data_dir, "passengers"), plan).charts()
    schema = """stage STRING, column_name STRING, phase STRING, bar_no INT, left_edge DOUBLE, category STRING,
        value_count BIGINT, height DOUBLE"""
    return create_small_table(spark, bars, schema)
