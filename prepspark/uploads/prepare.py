"""Prepare many uploads in one job. Files that fail to load and steps that can't run don't affect the others.

A job publishes these tables, all keyed by `upload_id`:

    dataset      the prepared CSV lines; line 0 is the header, and `copy_no` numbers the rows added by balancing
    reports      one row per upload: its status or error, target, and shape and quality score before and after
    stages       each stage's status, strategy or skip reason, and the same metrics before and after it
    actions      every step, including rule-generated ones, with its validation result and fitted values
    categories   the fitted encoders' categories, by the `column_no` of their action
    profile      statistics for every column as it was uploaded
    charts       bar chart data for the first columns that each stage changed, before and after it
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from prepspark.functions.draws import DEFAULT_SEED
from prepspark.functions.sql import array, text
from prepspark.plans.rules import Rules
from prepspark.session import run_concurrently
from prepspark.settings import BROADCAST_BYTES
from prepspark.sources.outputs import DATASET, Output, Version, resolve_job_folder
from prepspark.sources.scratch import materialize, scratch_space
from prepspark.sources.tables import create_empty_table
from prepspark.uploads import report
from prepspark.uploads.advice import choose_targets, tasks
from prepspark.uploads.datasets import (
    UPLOAD_KEYS,
    Datasets,
    UploadTables,
    collect_per_upload,
)
from prepspark.uploads.intake import LOADED, get_intake_status
from prepspark.uploads.layouts import (
    IS_IDENTIFIER,
    TARGET,
    to_csv_lines,
    with_column_roles,
)
from prepspark.uploads.profile import compute_column_stats
from prepspark.uploads.run import TRANSFORM_STAGES, UploadRun, union_tables
from prepspark.uploads.treatment import ACTION_COLUMNS
from prepspark.uploads.validation import OK, validate_steps, parse_stage_orders

REPORTS = "reports"
STAGES = "stages"
_BYTES_PER_ID = 16
_PROFILE_COLUMNS = """upload_id column_no column_name row_count missing_count is_numeric mean_value std_value skewness minimum
    maximum origin role distinct_count imbalance_ratio top_value q1 median q3 outlier_count is_indicator""".split()
_STEPS_SCHEMA = "upload_id BIGINT, stage STRING, step_id BIGINT, origin INT, column_name STRING, strategy STRING, verdict STRING"
_CATEGORIES_SCHEMA = "upload_id BIGINT, column_no INT, category STRING, value_count BIGINT, code BIGINT, share DOUBLE"
# Type checks are deferred until the step's stage runs, since an earlier stage may change the column's type.
_INITIAL_VERDICT = f"""CASE
    WHEN verdict NOT IN ('{OK}', 'wrong_type') THEN verdict
    WHEN NOT status <=> '{LOADED}' THEN 'not_loaded'
    WHEN NOT array_contains(stages, stage) THEN 'stage_not_requested'
    ELSE '{OK}'
END"""


def prepare_uploads(
    uploads: DataFrame,
    lines: DataFrame,
    steps: DataFrame,
    job_dir: str | None,
    rules: Rules = Rules(),
    seed: int = DEFAULT_SEED,
) -> Version:
    """Run each successfully loaded upload through its requested stages, in the requested order.

    A stage that transforms columns applies the upload's own steps, or falls back to the rules if it has none. The
    rules also choose between PCA and feature selection, and between random oversampling and SMOTE.
    """
    spark = uploads.sparkSession
    with Output(
        spark, resolve_job_folder(spark, job_dir)
    ).publish() as version, scratch_space(spark):
        datasets = Datasets.parsed_once(lines)
        requests_query = (
            get_intake_status(uploads, datasets)
            .join(parse_stage_orders(uploads), UPLOAD_KEYS)
            .join(tasks(uploads), UPLOAD_KEYS)
        )
        requests, datasets.columns = run_concurrently(
            spark,
            lambda: materialize(requests_query, "requests"),
            lambda: compute_column_stats(datasets),
        )
        detected_targets = choose_targets(uploads, datasets.columns)
        loaded = requests.filter(col("status") == LOADED)
        targets = detected_targets.withColumnRenamed("column_no", "target_no").join(
            loaded, UPLOAD_KEYS, "left_semi"
        )
        validation_results = (
            validate_steps(steps, datasets)
            .withColumnRenamed("column_no", "origin")
            .join(requests, UPLOAD_KEYS, "left")
        )
        columns, validated_steps = run_concurrently(
            spark,
            lambda: materialize(with_column_roles(datasets, targets), "roles"),
            lambda: materialize(
                validation_results.withColumn("verdict", expr(_INITIAL_VERDICT)).select(
                    ACTION_COLUMNS
                ),
                "steps",
            ),
        )
        _run_and_write(
            datasets, requests, columns, validated_steps, rules, seed, version
        )
        return version


def prepare_uploads_by_rule(
    lines: DataFrame,
    job_dir: str | None,
    label_cols: Collection[str] = ("outcome",),
    rules: Rules = Rules(),
) -> Version:
    """Impute, encode and scale every dataset using the rules. Invalid lines are dropped and all valid rows are kept.

    Numeric columns that are listed in `label_cols` or end in `_id` pass through unchanged.
    """
    spark = lines.sparkSession
    with Output(
        spark, resolve_job_folder(spark, job_dir)
    ).publish() as version, scratch_space(spark):
        datasets = Datasets(lines)
        # Materialize the headers: the requests, rows and profile all need them, and finding them scans all lines.
        datasets.headers = materialize(datasets.headers, "headers")
        requests_query = (
            lines.select(*UPLOAD_KEYS)
            .distinct()
            .join(datasets.headers, UPLOAD_KEYS, "left")
            .selectExpr(
                "upload_id",
                f"IF(column_count IS NULL, 'failed', '{LOADED}') AS status",
                "IF(column_count IS NULL, 'The file has no readable header', NULL) AS error",
                "array('imputation', 'encoding', 'transformation') AS stages",
                "false AS is_classification",
                "false AS is_regression",
                "int(NULL) AS target_no",
            )
        )
        requests, datasets.columns = run_concurrently(
            spark,
            lambda: materialize(requests_query, "requests"),
            lambda: compute_column_stats(datasets),
        )
        is_label = f"is_numeric AND array_contains(CAST({array(map(text, label_cols))} AS ARRAY<STRING>), column_name)"
        columns = materialize(
            with_column_roles(datasets, requests, f"{IS_IDENTIFIER} OR {is_label}"),
            "roles",
        )
        _run_and_write(
            datasets,
            requests,
            columns,
            create_empty_table(spark, _STEPS_SCHEMA),
            rules,
            DEFAULT_SEED,
            version,
        )
        return version


def _run_and_write(
    datasets: Datasets,
    requests: DataFrame,
    columns: DataFrame,
    steps: DataFrame,
    rules: Rules,
    seed: int,
    version: Version,
) -> None:
    loaded = requests.filter(col("status") == LOADED)
    plans = loaded.select("upload_id", "stages", "is_classification", "is_regression")
    can_broadcast_ids = plans.count() * _BYTES_PER_ID <= BROADCAST_BYTES.of(
        version.spark
    )
    initial_tables = UploadTables(
        datasets.rows.selectExpr("*", "0L AS copy_no"),
        columns,
        datasets.spread,
        can_broadcast_ids,
    )
    # Let the charts reuse the value counts already computed for the large uploads.
    initial_tables.large = datasets.large
    run = UploadRun.of(
        initial_tables, columns, plans, steps.filter(col("verdict") == OK), rules, seed
    )

    rejected_steps = steps.filter(col("verdict") != OK).selectExpr(
        "*", "int(NULL) AS column_no"
    )
    all_actions = union_tables(
        [rejected_steps, *(result.actions for result in run.treatments)]
    )
    encoder_categories = [
        result.categories for result in run.treatments if result.categories is not None
    ]
    layouts = plans.join(
        collect_per_upload(run.final(run.figures), "layout", "column_name"),
        UPLOAD_KEYS,
        "left",
    )
    headers = layouts.selectExpr(
        "upload_id", "coalesce(layout.column_name, array()) AS column_names"
    )
    output_tables = {
        DATASET: to_csv_lines(
            run.final(pass_tables.rows for pass_tables in run.tables), headers
        ),
        "categories": union_tables(
            [create_empty_table(version.spark, _CATEGORIES_SCHEMA), *encoder_categories]
        ),
        "profile": run.figures[0].select(_PROFILE_COLUMNS),
    }

    def write_reports() -> None:
        pass_metrics = report.compute_pass_metrics(run)
        targets = (
            run.figures[0]
            .filter(col("role") == TARGET)
            .selectExpr("upload_id", "column_name AS target")
        )
        summary = requests.join(targets, UPLOAD_KEYS, "left").selectExpr(
            "upload_id",
            f"IF(status = '{LOADED}', 'prepared', status) AS status",
            "error",
            "stages",
            "target",
            "0 AS turn_before",
            f"size({TRANSFORM_STAGES}) AS turn_after",
        )
        version.write_tables(
            **{
                REPORTS: report.join_before_after_metrics(summary, pass_metrics),
                STAGES: report.build_stage_reports(run, pass_metrics),
            }
        )

    run_concurrently(
        version.spark,
        write_reports,
        lambda: version.write_tables(**output_tables),
        lambda: version.write_table(
            "charts",
            report.build_stage_charts(run, version.write_table("actions", all_actions)),
        ),
    )
