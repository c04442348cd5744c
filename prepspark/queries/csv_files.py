"""Load and export a large CSV dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepspark.plans.jobs import QUARANTINE
from prepspark.queries.columns import MANIFEST_SCHEMA
from prepspark.session import run_concurrently
from prepspark.sources.csv_files import validate_lines, write_csv
from prepspark.sources.outputs import DATASET, Output, resolve_job_folder
from prepspark.sources.tables import read_raw_table, read_table


def csv_load_validated(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Parse the manifest lines once into a typed table and a quarantine table, and return each line's status."""
    lines = validate_lines(
        read_raw_table(spark, data_dir, "manifest_lines"), MANIFEST_SCHEMA
    ).materialized()
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        run_concurrently(
            spark,
            lambda: version.write_table(DATASET, lines.rows()),
            lambda: version.write_table(QUARANTINE, lines.quarantine()),
        )
    return lines.table.select("line_id", "status", "bad_field", "record.*")


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Export the passengers as CSV, replacing any previous export, and return the rows read back from the files."""
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        return write_csv(
            read_table(spark, data_dir, "passengers"), version.path(DATASET)
        )
