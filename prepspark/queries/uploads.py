"""Batch jobs that process all uploaded files together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prepspark.sources.outputs import DATASET, Output, resolve_job_folder
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import read_raw_table
from prepspark.uploads.advice import (
    detect_targets,
    recommend_sampling,
    get_stage_skip_reasons,
)
from prepspark.uploads.balancing import balance_uploads, undersample_uploads
from prepspark.uploads.datasets import COLUMN_KEYS, ROW_KEYS, Datasets
from prepspark.uploads.intake import infer_types, preview, ingest_uploads
from prepspark.uploads.prepare import (
    REPORTS,
    STAGES,
    prepare_uploads,
    prepare_uploads_by_rule,
)
from prepspark.uploads.profile import (
    compute_column_histograms,
    profile_columns,
    score_uploads,
    summarise_uploads,
)
from prepspark.uploads.reduction import project_uploads
from prepspark.uploads.steps import StagePass
from prepspark.uploads.validation import (
    OK,
    accepted_steps,
    validate_steps,
    parse_stage_orders,
)


def upload_intake(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Ingest each upload independently and write its status (accepted, rejected or failed) and accepted rows."""
    return ingest_uploads(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir), job_dir
    ).drop("error")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded column's name and the type inferred from all its values."""
    return infer_types(_read_datasets(spark, data_dir))


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight rows of each upload as text."""
    return preview(_read_datasets(spark, data_dir))


def uploads_stage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's free-text request into an ordered list of stages."""
    return parse_stage_orders(_read_uploads(spark, data_dir))


def uploads_plan_validation(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Validate each plan step against its upload and write the accepted and rejected steps."""
    validated_df = materialize(
        validate_steps(
            _read_plan_steps(spark, data_dir), _read_datasets(spark, data_dir)
        ),
        "judged-steps",
    )
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        is_valid = col("verdict") == OK
        version.write_tables(
            accepted=validated_df.filter(is_valid).drop("verdict"),
            refused=validated_df.filter(~is_valid),
        )
    return validated_df.select("step_id", "upload_id", "verdict")


def uploads_prepare_by_plan(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Prepare each upload according to its plan, write the datasets and return one report per upload."""
    lines_df = read_raw_table(spark, data_dir, "upload_lines")
    version = prepare_uploads(
        _read_uploads(spark, data_dir),
        lines_df,
        _read_plan_steps(spark, data_dir),
        job_dir,
    )
    return _with_total_scores(version.read_table(REPORTS))


def uploads_run_report(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Run each upload's stages in the requested order and return each stage's status, shapes and quality scores."""
    lines_df = read_raw_table(spark, data_dir, "upload_lines")
    version = prepare_uploads(
        _read_uploads(spark, data_dir),
        lines_df,
        _read_plan_steps(spark, data_dir),
        job_dir,
    )
    return _with_total_scores(version.read_table(STAGES))


def uploads_prepare_auto(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Apply rule-based imputation, encoding and scaling to each upload and return the rows as feature arrays."""
    prepared_df = prepare_uploads_by_rule(
        read_raw_table(spark, data_dir, "upload_lines"), job_dir
    ).read_table(DATASET)
    features_expr = "IF(line_text = '', array(), try_cast(split(line_text, ',') AS ARRAY<DOUBLE>)) AS features"
    return prepared_df.filter("line_no > 0").selectExpr(*ROW_KEYS, features_expr)


def uploads_pca_project(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Fit PCA per upload and replace its features with the components that explain 95% of the variance."""
    return project_uploads(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir), job_dir
    )


def uploads_balance_classes(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Balance each classification upload, using random oversampling if it is small and interpolation if large."""
    return balance_uploads(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir), job_dir
    )


def uploads_undersample(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Undersample the majority class of each imbalanced classification upload and report which rows were kept."""
    return undersample_uploads(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir), job_dir
    )


def uploads_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uploaded column: missing and distinct counts, plus numeric statistics or the top value."""
    base_columns = ["is_numeric", "row_count", "missing_count", "distinct_count"]
    stat_exprs = [
        "mean_value",
        "median AS median_value",
        "std_value",
        "outlier_count",
        "top_value",
    ]
    return profile_columns(_read_datasets(spark, data_dir)).selectExpr(
        *COLUMN_KEYS, *base_columns, *stat_exprs
    )


def uploads_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each upload's shape, column types, missing values and duplicate rows."""
    return summarise_uploads(_read_datasets(spark, data_dir))


def uploads_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 12-bin histogram of every numeric column in each upload."""
    return compute_column_histograms(_read_datasets(spark, data_dir))


def uploads_detect_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's most likely target column, given its objective."""
    targets_df = detect_targets(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir)
    )
    return targets_df.select(*COLUMN_KEYS, "column_name", "distinct_count", "chosen_by")


def uploads_stage_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stages can be skipped for each upload, and why."""
    return get_stage_skip_reasons(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir)
    )


def uploads_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality score and grade of each raw upload."""
    return score_uploads(_read_datasets(spark, data_dir))


def suggest_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a class-balancing strategy based on each upload's objective, size and imbalance."""
    return recommend_sampling(
        _read_uploads(spark, data_dir), _read_datasets(spark, data_dir)
    )


def uploads_impute_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each upload's imputation steps in order and return the remaining cells."""
    stage = _fit_stage(spark, data_dir, "imputation")
    retained_columns_df = stage.datasets.columns.join(
        stage.steps.filter("strategy = 'drop_column'"), COLUMN_KEYS, "left_anti"
    )
    return stage.datasets.cells(stage.rows(), retained_columns_df).drop("field")


def uploads_outliers_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each upload's outlier steps and return the remaining cells of the numeric columns they cover."""
    return (
        _fit_stage(spark, data_dir, "outlier", "is_numeric")
        .numbers()
        .withColumnRenamed("x", "treated_value")
    )


def uploads_encode_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each upload's encoding steps and return each encoded cell's label code, frequency or one-hot index."""
    return (
        _fit_stage(spark, data_dir, "encoding")
        .codes()
        .withColumnRenamed("x", "encoded_value")
    )


def uploads_scale_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and apply the scaling steps per upload and return the cells of the scaled numeric columns."""
    return (
        _fit_stage(spark, data_dir, "transformation", "is_numeric")
        .numbers()
        .withColumnRenamed("x", "scaled_value")
    )


def _with_total_scores(reports_df: DataFrame) -> DataFrame:
    score_exprs = (
        f"quality_{phase}.{field} AS {name}_{phase}"
        for field, name in (("total", "score"), ("grade", "grade"))
        for phase in ("before", "after")
    )
    return reports_df.selectExpr(
        "* EXCEPT (quality_before, quality_after)", *score_exprs
    )


def _fit_stage(
    spark: SparkSession, data_dir: str, stage: str, step_filter: str = "true"
) -> StagePass:
    datasets = _read_datasets(spark, data_dir)
    steps_df = accepted_steps(
        _read_plan_steps(spark, data_dir), datasets, stage
    ).filter(step_filter)
    return StagePass(datasets, datasets.rows, steps_df, [stage])


def _read_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    return Datasets(read_raw_table(spark, data_dir, "upload_lines"))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "uploads")


def _read_plan_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "plan_steps")
