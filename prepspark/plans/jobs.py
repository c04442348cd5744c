"""Entry points for scheduled jobs: prepare, load or profile tables and CSV files, or replay a preparation.

Each job publishes one version of its output folder, which contains:

    dataset/            the prepared rows, as Parquet or CSV
    preparation/        the fitted values, for `replay`
    report.md           the human-readable report
    status.json         completed or failed, with errors and warnings
    plan.json           the plan as executed
    stages.json         each stage's status, and the table's shape before and after it
    actions.json        each step's fitted values and affected row count
    preview.json        the dataset's first rows as text
    quality.json        the quality score
    charts.json         before-and-after bar chart data for the first columns that each stage changed
    class_balance/      the class distribution before resampling, if the plan has a sampling stage
    profile.json        the column profile and summary.json, if the plan has a profiling stage
    quarantine/         the CSV input lines that couldn't be loaded
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from prepspark.errors import InputError, PlanError, PreparationError
from prepspark.functions.families import nullify_non_finite
from prepspark.operators.profile import TableProfile, preview_rows, profile_table
from prepspark.operators.statistics import TableStats
from prepspark.plans import report
from prepspark.plans.plan import Plan
from prepspark.plans.preparation import Preparation
from prepspark.plans.runner import Run, run_plan
from prepspark.plans.score import count_outliers, score_run
from prepspark.session import run_concurrently
from prepspark.sources import files
from prepspark.sources.csv_files import CsvOptions, read_csv, write_csv
from prepspark.sources.outputs import (
    DATASET,
    Output,
    Version,
    resolve_job_folder,
    publish_dataset,
)
from prepspark.sources.scratch import scratch_space

PREPARATION = "preparation"
QUARANTINE = "quarantine"
REPORT = "report.md"


@dataclass(frozen=True)
class JobResult:
    """A job's published output. `dataset` reads back the written rows; a failed job has `errors` instead."""

    version: Version
    sections: report.Sections
    run: Run | None = None
    dataset: DataFrame | None = None
    errors: Sequence[str] = ()

    def or_raise(self) -> JobResult:
        if self.errors:
            raise PreparationError("; ".join(self.errors))
        return self


def prepare_table(
    df: DataFrame,
    plan: Plan,
    job_dir: str | None,
    source: str = "table",
    with_report: bool = True,
) -> JobResult:
    """Run a plan on a table and publish the result. An incompatible plan raises before anything is written.

    With `with_report=False`, the Markdown report, preview, charts and quality score are skipped.
    """
    run = run_plan(df, plan)
    with Output(
        df.sparkSession, resolve_job_folder(df.sparkSession, job_dir)
    ).publish() as version:
        return _write_run(run, version, source, as_csv=False, with_report=with_report)


def prepare_csv(
    spark: SparkSession,
    path: str,
    objective: str,
    job_dir: str | None,
    plan: Plan = Plan(),
    options: CsvOptions = CsvOptions(),
) -> JobResult:
    """Prepare CSV files for a learning objective and publish the result as CSV.

    By default, types are inferred and rules select the target, stages and strategies. An unreadable
    input or an invalid plan is recorded as the job's error, and no dataset is written.
    """
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        try:
            csv_input = read_csv(spark, path, options)
            run, warnings, _ = run_concurrently(
                spark,
                lambda: run_plan(csv_input.rows(), replace(plan, objective=objective)),
                csv_input.warnings,
                lambda: version.write_table(QUARANTINE, csv_input.quarantine()),
            )
        except (InputError, PlanError) as error:
            return _write_failure(version, path, objective, [str(error)])
        return _write_run(
            run, version, path, as_csv=True, with_report=True, warnings=warnings
        )


def load_csv(
    spark: SparkSession,
    path: str,
    job_dir: str | None,
    options: CsvOptions = CsvOptions(),
) -> JobResult:
    """Publish CSV files as a typed table and a quarantine table. An unreadable file is recorded as the job's error."""
    with Output(
        spark, resolve_job_folder(spark, job_dir)
    ).publish() as version, scratch_space(spark):
        try:
            csv_input = read_csv(spark, path, options)
        except InputError as error:
            return _write_failure(version, path, "", [str(error)])
        written_tables = version.write_tables(
            **{DATASET: csv_input.rows(), QUARANTINE: csv_input.quarantine()}
        )
        version.write_records(
            "status",
            [{"status": "completed", "errors": [], "warnings": csv_input.warnings()}],
        )
        return JobResult(version, {}, dataset=written_tables[DATASET])


def profile_job(df: DataFrame, job_dir: str | None, exact: bool = True) -> TableProfile:
    """Publish a table's profile without modifying the data."""
    profile = profile_table(TableStats(nullify_non_finite(df), exact))
    with Output(
        df.sparkSession, resolve_job_folder(df.sparkSession, job_dir)
    ).publish() as version:
        _write_profile(profile, version)
    return profile


def publish_preparation(
    spark: SparkSession, preparation: Preparation, job_dir: str
) -> str:
    """Publish a preparation without a dataset, and return the folder to load it from."""
    with Output(spark, job_dir).publish() as version:
        preparation.save(spark, version.path(PREPARATION))
        return version.path(PREPARATION)


def replay(df: DataFrame, preparation_dir: str, job_dir: str | None) -> DataFrame:
    """Apply a saved preparation to new rows without refitting, and publish the result."""
    return publish_dataset(
        Preparation.load(df.sparkSession, preparation_dir).transform(df), job_dir
    )


def _write_run(
    run: Run,
    version: Version,
    source: str,
    as_csv: bool,
    with_report: bool,
    warnings: Sequence[str] = (),
) -> JobResult:
    spark = version.spark
    warnings = [*warnings, *run.warnings]

    def write_dataset(df: DataFrame) -> DataFrame:
        return (
            write_csv(df, version.path(DATASET))
            if as_csv
            else version.write_table(DATASET, df)
        )

    dataset, profile, *_ = run_concurrently(
        spark,
        lambda: run.write(write_dataset),
        lambda: run.profile,
        lambda: run.preparation.save(spark, version.path(PREPARATION)),
        lambda: version.write_records("charts", run.charts()) if with_report else None,
        lambda: count_outliers(run) if with_report else None,
    )
    version.write_records("stages", [stage.record() for stage in run.reports])
    version.write_records("actions", run.action_log())
    files.write_text(spark, version.path("plan.json"), run.plan.to_json())
    version.write_records(
        "status", [{"status": "completed", "errors": [], "warnings": warnings}]
    )
    if profile:
        _write_profile(profile, version)
    if (sampling := run.outcome("sampling")) and sampling.balance:
        version.write_table("class_balance", sampling.balance.report())
    sections = {}
    if with_report:
        score = [row.asDict() for row in score_run(run).collect()]
        sections = report.build_run_sections(run, source, score, warnings)
        version.write_records("quality", score)
        version.write_records("preview", preview_rows(dataset))
        files.write_text(spark, version.path(REPORT), report.render_report(sections))
    return JobResult(version, sections, run, dataset)


def _write_failure(
    version: Version, source: str, objective: str, errors: list[str]
) -> JobResult:
    sections = report.build_failure_sections(source, objective, errors)
    version.write_records(
        "status", [{"status": "failed", "errors": errors, "warnings": []}]
    )
    files.write_text(
        version.spark, version.path(REPORT), report.render_report(sections)
    )
    return JobResult(version, sections, errors=errors)


def _write_profile(profile: TableProfile, version: Version) -> None:
    version.write_records("profile", profile.records())
    version.write_records("summary", [profile.summary()])
