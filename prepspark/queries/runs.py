"""End-to-end preparation jobs that turn raw data into a stored, model-ready dataset."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from prepspark.errors import RunStopped
from prepspark.functions.families import require_numeric
from prepspark.functions.sql import array, text, vector
from prepspark.operators.classes import with_class_counts
from prepspark.operators.statistics import TableStats
from prepspark.plans.jobs import prepare_csv, prepare_table, publish_preparation, replay
from prepspark.plans.plan import AUTO, Plan
from prepspark.plans.preparation import Preparation
from prepspark.plans.refit import (
    publish_batches,
    rerun_with_refit,
    with_refitted_stages,
)
from prepspark.plans.resume import StageEvent, ResumableRun
from prepspark.plans.runner import run_plan
from prepspark.queries.columns import GAUGES, MANIFEST_SCHEMA, MEASURES
from prepspark.session import run_concurrently
from prepspark.sources.csv_files import CsvOptions, write_lines
from prepspark.sources.outputs import resolve_job_folder
from prepspark.sources.scratch import new_scratch_path
from prepspark.sources.tables import read_raw_table, read_table, create_small_table


def prepare_csv_auto(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Prepare the manifest files given only the objective, and return the written dataset.

    The schema is inferred, and rules choose the target, stages and strategies. A column with a few malformed
    numbers is still inferred as numeric: those values are set to null and reported, and their rows are kept.
    """
    path = _land_manifest(spark, data_dir)
    options = CsvOptions(misfit_share=0.02)
    return (
        prepare_csv(spark, path, "binary classification", job_dir, options=options)
        .or_raise()
        .dataset
    )


def prepare_manifest_csv(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Load the manifest files with an explicit schema, quarantine bad lines, then impute, clip, encode and scale."""
    plan = Plan(
        {
            "profiling": AUTO,
            "imputation": {
                "age": "median",
                "siblings": "median",
                "fare": "median",
                "sex": "mode",
                "port": "mode",
            },
            "outlier": {"siblings": "winsorize", "fare": "winsorize"},
            "encoding": {
                "sex": "label",
                "port": "onehot",
                "full_name": "drop",
                "ticket": "drop",
                "cabin": "drop",
            },
            "transformation": {
                "age": "standard_scaler",
                "siblings": "minmax_scaler",
                "fare": "robust_scaler",
            },
        },
        target="survived",
    )
    path = _land_manifest(spark, data_dir)
    result = prepare_csv(
        spark, path, "binary classification", job_dir, plan, CsvOptions(MANIFEST_SCHEMA)
    ).or_raise()
    port_step = result.run.preparation.stage("encoding").step_for("port")
    select_exprs = [
        "passenger_id",
        "survived",
        "travel_class",
        "int(sex) AS sex",
        "age",
        "siblings",
        "parents",
        "fare",
    ]
    return result.dataset.selectExpr(*select_exprs, f"{port_step.flags} AS port_flags")


def prepare_passengers_table(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Run an explicit plan on the labelled rows of `passengers` and write the model-ready table."""
    plan = Plan(
        {
            "imputation": {
                "age": "median",
                "fare": "median",
                "sex": "mode",
                "occupation": "mode",
                "hometown": "constant",
            },
            "outlier": {"age": "winsorize", "fare": "log_transform"},
            "encoding": {
                "sex": "label",
                "occupation": "label",
                "hometown": "frequency",
            },
            "transformation": {"age": "minmax_scaler", "fare": "standard_scaler"},
        },
        objective="binary classification",
        target="survived",
    )
    labelled_df = read_raw_table(spark, data_dir, "passengers").filter(
        "survived IS NOT NULL"
    )
    passengers_df = labelled_df.select(
        "passenger_id", "survived", "sex", "age", "fare", "hometown", "occupation"
    )
    prepared_df = prepare_table(passengers_df, plan, job_dir, with_report=False).dataset
    return prepared_df.withColumns(
        {name: col(name).cast("int") for name in ("sex", "occupation")}
    )


def prepare_air_regression(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Impute, filter, clip and scale `air_readings` for a regression on pm25, leaving the target unscaled."""
    scalers = {
        "temp_avg": "standard_scaler",
        "pressure": "standard_scaler",
        "humidity": "minmax_scaler",
        "visibility": "robust_scaler",
        "wind_speed": "robust_scaler",
        "rain": "minmax_scaler",
    }
    measures = [*scalers, "pm25"]
    plan = Plan(
        {
            "imputation": dict.fromkeys(measures, "median"),
            "outlier": {
                "temp_avg": "drop_rows",
                "pressure": "drop_rows",
                "wind_speed": "winsorize",
                "rain": "log_transform",
            },
            "transformation": scalers,
            "sampling": AUTO,
        },
        objective="regression",
        target="pm25",
    )
    readings_df = read_raw_table(spark, data_dir, "air_readings")
    require_numeric(readings_df, measures)
    return prepare_table(
        readings_df.select("reading_id", *measures), plan, job_dir, with_report=False
    ).dataset


def prepare_auto_regression(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Prepare `air_readings` with rule-based strategies and return each feature's strategies and final range."""
    plan = Plan(
        {"imputation": AUTO, "outlier": AUTO, "transformation": AUTO},
        objective="regression",
        target="pm25",
        identifiers=["reading_id"],
    )
    readings_df = (
        read_table(spark, data_dir, "air_readings")
        .filter("pm25 IS NOT NULL")
        .select("reading_id", *MEASURES)
    )
    result = prepare_table(readings_df, plan, job_dir, with_report=False)
    imputers, outlier_actions, scalers = (
        {s.column: s.strategy for s in stage.steps}
        for stage in result.run.preparation.stages
    )
    features = MEASURES[:-1]
    moments = TableStats(result.dataset).moments(
        [name for name in features if name in result.dataset.columns]
    )

    def build_row(name: str) -> tuple:
        if name not in moments:
            return name, imputers[name], None, None, None, None, None
        strategies = (
            imputers.get(name, "none"),
            outlier_actions.get(name, "keep"),
            scalers[name],
        )
        return (
            name,
            *strategies,
            moments[name].count,
            moments[name].minimum,
            moments[name].maximum,
        )

    schema = """column_name STRING, imputation STRING, outlier_action STRING, scaling STRING,
        row_count BIGINT, min_value DOUBLE, max_value DOUBLE"""
    return create_small_table(spark, map(build_row, features), schema)


def prepare_inspections_balanced(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Impute, encode, scale, select features and oversample `inspections`; return each row with its copy count."""
    plan = Plan(
        {
            "imputation": dict.fromkeys(GAUGES, "median"),
            "encoding": {"defect": "label"},
            "transformation": dict.fromkeys(GAUGES, "standard_scaler"),
            "dimensionality": {"strategy": "select_k_best", "keep": 16},
            "sampling": {"strategy": "oversample"},
        },
        objective="multiclass classification",
        target="defect",
        row_key="inspection_id",
        empty_fill=0.0,
    )
    labelled_df = read_raw_table(spark, data_dir, "inspections").filter(
        "defect IS NOT NULL"
    )
    result = prepare_table(
        labelled_df.select("inspection_id", *GAUGES, "defect"),
        plan,
        job_dir,
        with_report=False,
    )
    selected_features = [name for name in GAUGES if name in result.dataset.columns]
    copy_counts_df = result.dataset.groupBy(*result.dataset.columns).agg(
        count("*").alias("copies")
    )
    return with_class_counts(copy_counts_df, result.dataset, "defect").selectExpr(
        "inspection_id",
        "int(defect) AS defect_code",
        f"{array(map(text, selected_features))} AS selected",
        f"{vector(selected_features)} AS features",
        "copies",
        "class_rows",
    )


def prepare_clustering_features(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Impute, clip and standardise the gauge columns, then apply PCA, retaining 95% of the variance."""
    plan = Plan(
        {
            "imputation": dict.fromkeys(GAUGES, "median"),
            "outlier": dict.fromkeys(GAUGES, "winsorize"),
            "transformation": dict.fromkeys(GAUGES, "standard_scaler"),
            "dimensionality": {"strategy": "pca", "keep": 0.95},
        },
        objective="clustering",
        row_key="inspection_id",
        empty_fill=0.0,
    )
    inspections_df = read_raw_table(spark, data_dir, "inspections").select(
        "inspection_id", *GAUGES
    )
    result = prepare_table(inspections_df, plan, job_dir, with_report=False)
    (pca_step,) = result.run.preparation.stage("dimensionality").steps
    return result.dataset.selectExpr(
        "inspection_id", f"{pca_step.coordinates} AS components"
    )


def replay_fitted_plan(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Fit and save a preparation on `passengers`, then load it and apply it to later batches without refitting."""
    plan = Plan(
        {
            "imputation": {
                "age": "median",
                "fare": "median",
                "sex": "mode",
                "port": "mode",
                "hometown": "constant",
            },
            "outlier": {"fare": "winsorize"},
            "encoding": {"sex": "label", "hometown": "frequency", "port": "onehot"},
            "transformation": {"age": "standard_scaler", "fare": "minmax_scaler"},
        }
    )
    job_dir = resolve_job_folder(spark, job_dir)
    features = ["sex", "age", "fare", "hometown", "port"]
    preparation = run_plan(
        read_raw_table(spark, data_dir, "passengers").select(*features), plan
    ).preparation
    saved_path = publish_preparation(spark, preparation, f"{job_dir}/fitted")
    batches_df = read_raw_table(spark, data_dir, "passenger_batches").select(
        "delivery_id", "passenger_id", *features
    )
    flags_expr = f"{preparation.stage('encoding').step_for('port').flags} AS port_flags"
    prepared_df = replay(batches_df, saved_path, f"{job_dir}/replayed")
    return prepared_df.selectExpr(
        "delivery_id",
        "passenger_id",
        "int(sex) AS sex",
        "age",
        "fare",
        "hometown",
        flags_expr,
    )


def rerun_plan_with_refit(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Rerun a saved preparation per daily batch, reusing fill values and bounds but refitting encoders and scalers."""
    base_plan = Plan(
        {
            "imputation": {"age": "median", "fare": "median", "sex": "mode"},
            "outlier": {"fare": "winsorize"},
        }
    )
    refit_stages = {
        "encoding": {"sex": "label", "hometown": "frequency"},
        "transformation": {"age": "standard_scaler", "fare": "robust_scaler"},
    }
    job_dir = resolve_job_folder(spark, job_dir)
    features = ["sex", "age", "fare", "hometown"]
    preparation = run_plan(
        read_raw_table(spark, data_dir, "passengers").select(*features), base_plan
    ).preparation
    saved_path = publish_preparation(
        spark, with_refitted_stages(preparation, refit_stages), f"{job_dir}/recorded"
    )
    batches_df = read_raw_table(spark, data_dir, "passenger_batches").select(
        "delivery_id", "batch_no", *features
    )
    prepared_df = rerun_with_refit(
        batches_df, Preparation.load(spark, saved_path), "batch_no"
    )
    return publish_batches(
        prepared_df.withColumn("sex", col("sex").cast("int")),
        "batch_no",
        f"{job_dir}/batches",
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Simulate a failure before the outlier stage is published, resume the run and return per-stage statistics."""
    measures = ["temp_avg", "pressure", "pm25"]
    strategies = {
        "imputation": "median",
        "outlier": "drop_rows",
        "transformation": "minmax_scaler",
    }
    plan = Plan(
        {
            stage: dict.fromkeys(measures, strategy)
            for stage, strategy in strategies.items()
        }
    )

    def stop_first_attempt(event: StageEvent) -> None:
        if (event.attempt, event.stage, event.kind) == (1, "outlier", "written"):
            raise RunStopped("Stopped for the recovery drill")

    readings_df = read_raw_table(spark, data_dir, "air_readings").select(
        "reading_id", *measures
    )
    job = ResumableRun(spark, resolve_job_folder(spark, job_dir), stop_first_attempt)
    with suppress(RunStopped):
        job.run(readings_df, plan)
    stages = job.run(readings_df, plan)
    stage_moments = run_concurrently(
        spark, *(partial(TableStats(stage.data).moments, measures) for stage in stages)
    )
    rows = [
        (
            stage.stage,
            name,
            stage.attempt,
            stage.row_count,
            moments.mean,
            moments.maximum,
        )
        for stage, moments_by_column in zip(stages, stage_moments)
        for name, moments in moments_by_column.items()
    ]
    schema = "stage STRING, column_name STRING, attempt INT, row_count BIGINT, mean_value DOUBLE, max_value DOUBLE"
    return create_small_table(spark, rows, schema)


def _land_manifest(spark: SparkSession, data_dir: str) -> str:
    """Recreate the original CSV files from `manifest_lines` and return their directory."""
    landing_dir = new_scratch_path(spark, "manifest-files")
    lines_df = read_raw_table(spark, data_dir, "manifest_lines")
    with_header_df = lines_df.withColumn("header", lit(",".join(MANIFEST_SCHEMA.names)))
    write_lines(with_header_df, landing_dir, order="line_id", header="header")
    return landing_dir
