"""CLI for the prepare, profile and replay jobs. Run it with `python -m prepspark` or through spark-submit."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prepspark.errors import InputError, PlanError, PreparationError
from prepspark.plans.jobs import (
    PREPARATION,
    prepare_csv,
    prepare_table,
    profile_job,
    replay,
)
from prepspark.plans.plan import Plan
from prepspark.plans.preparation import Preparation
from prepspark.session import build_session
from prepspark.sources import files
from prepspark.sources.csv_files import CsvOptions, read_csv
from prepspark.sources.outputs import Output
from prepspark.sources.scratch import scratch_space


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its published output directory and return the exit code."""
    options = _build_parser().parse_args(argv)
    spark = build_session(options.master)
    try:
        with scratch_space(spark):
            options.job(spark, options)
    except PreparationError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(Output(spark, options.job_dir).current().folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input", help="a file, folder or glob on any file system that Spark can reach"
    )
    common.add_argument("job_dir", help="the folder to publish the results in")
    common.add_argument("--format", choices=["csv", "parquet"], default="csv")
    common.add_argument(
        "--misfit-share",
        type=float,
        default=0.0,
        help="share of typos that a numeric column may have",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="prepspark", description="Prepare tables for model training."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    prepare_parser = commands.add_parser(
        "prepare", parents=[common], help="write a model-ready dataset and its report"
    )
    prepare_parser.add_argument(
        "--objective",
        help='what the model should learn, such as "binary classification"',
    )
    prepare_parser.add_argument(
        "--target", help="the label column; detected if left out"
    )
    prepare_parser.add_argument(
        "--plan",
        help="a JSON file of stages and strategies; rules choose them if left out",
    )
    prepare_parser.set_defaults(job=_run_prepare)
    commands.add_parser(
        "profile", parents=[common], help="describe every column"
    ).set_defaults(job=_run_profile)
    replay_parser = commands.add_parser(
        "replay",
        parents=[common],
        help="apply an earlier job's fitted values to new rows",
    )
    replay_parser.add_argument(
        "--fitted", required=True, help="the job folder of the earlier run"
    )
    replay_parser.set_defaults(job=_run_replay)
    return parser


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.plan and not files.exists(spark, options.plan):
        raise PlanError(f"There is no plan file {options.plan}")
    plan = (
        Plan.from_json(files.read_text(spark, options.plan)) if options.plan else Plan()
    )
    plan = replace(
        plan,
        objective=options.objective or plan.objective,
        target=options.target or plan.target,
    )
    if options.format == "parquet":
        prepare_table(
            _read_input(spark, options), plan, options.job_dir, source=options.input
        )
    else:
        prepare_csv(
            spark,
            options.input,
            plan.objective,
            options.job_dir,
            plan,
            _build_csv_options(options),
        ).or_raise()


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    profile_job(_read_input(spark, options), options.job_dir)


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    fitted_path = Output(spark, options.fitted).current().path(PREPARATION)
    replay(
        _read_input(spark, options, Preparation.load(spark, fitted_path).input_schema),
        fitted_path,
        options.job_dir,
    )


def _build_csv_options(options: argparse.Namespace) -> CsvOptions:
    return CsvOptions(misfit_share=options.misfit_share)


def _read_input(
    spark: SparkSession, options: argparse.Namespace, schema: StructType | None = None
) -> DataFrame:
    """Read the input as a DataFrame. CSV columns in `schema` use its types instead of inferred ones."""
    if options.format != "parquet":
        parsed_csv = read_csv(
            spark,
            options.input,
            replace(_build_csv_options(options), known_types=schema),
        )
        for warning in parsed_csv.warnings():
            print(f"warning: {warning}", file=sys.stderr)
        return parsed_csv.rows()
    try:
        return spark.read.parquet(options.input)
    except AnalysisException as error:
        raise InputError(f"Could not read {options.input}: {error}") from error
