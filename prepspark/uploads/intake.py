"""Upload ingestion: file validation, type inference and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from prepspark.functions import csv_text
from prepspark.operators.profile import PREVIEW_ROWS
from prepspark.session import run_concurrently
from prepspark.sources.outputs import Output, resolve_job_folder
from prepspark.uploads.datasets import (
    COLUMN_KEYS,
    ROW_KEYS,
    UPLOAD_KEYS,
    Datasets,
    explode_cells,
)

LOADED = "loaded"


def get_intake_status(uploads: DataFrame, datasets: Datasets) -> DataFrame:
    """Return each upload's status (rejected, empty, parse_error or loaded), with an `error` message unless loaded."""
    header_lines = datasets.split_lines.filter("line_no = 0")
    headers = header_lines.selectExpr(
        "upload_id", "true AS has_header", "array_size(fields) AS column_count"
    )
    line_stats = datasets.data_lines.groupBy(*UPLOAD_KEYS).agg(
        expr("min(IF(is_row, NULL, line_no)) AS bad_line"),
        expr("count(*) AS row_count"),
    )
    status_sql = f"""CASE
        WHEN source_kind = 'file' AND NOT endswith(file_name, '.csv') THEN 'rejected'
        WHEN has_header IS NULL THEN 'empty'
        WHEN column_count IS NULL OR bad_line IS NOT NULL THEN 'parse_error'
        ELSE '{LOADED}'
    END"""
    error_sql = """CASE status
        WHEN 'rejected' THEN 'The file name does not end in .csv'
        WHEN 'empty' THEN 'The file has no header line'
        WHEN 'parse_error' THEN concat('Line ', coalesce(bad_line, 0), ' has a misplaced quote or too many fields')
    END"""
    with_status = (
        uploads.join(headers, UPLOAD_KEYS, "left")
        .join(line_stats, UPLOAD_KEYS, "left")
        .withColumn("status", expr(status_sql))
    )
    return with_status.selectExpr(
        "upload_id",
        "status",
        "IF(status = 'parse_error', coalesce(bad_line, 0), NULL) AS first_bad_line",
        f"IF(status = '{LOADED}', column_count, NULL) AS column_count",
        f"IF(status = '{LOADED}', coalesce(row_count, 0), NULL) AS row_count",
        f"{error_sql} AS error",
    )


def ingest_uploads(
    uploads: DataFrame, datasets: Datasets, job_dir: str | None
) -> DataFrame:
    """Publish the `status` table, and the `headers` and parsed `rows` of the loaded uploads. Returns `status`."""
    spark = uploads.sparkSession
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        status = version.write_table("status", get_intake_status(uploads, datasets))
        loaded = status.filter(col("status") == LOADED).select(*UPLOAD_KEYS)
        rows = datasets.attach(datasets.parsed_rows, loaded, "left_semi")
        parsed = rows.selectExpr(
            *ROW_KEYS, f"transform(fields, f -> {csv_text.value('f')}) AS fields"
        )
        run_concurrently(
            spark,
            lambda: version.write_table(
                "headers", datasets.headers.join(loaded, UPLOAD_KEYS, "left_semi")
            ),
            lambda: version.write_table("rows", parsed),
        )
        return status


def infer_types(datasets: Datasets) -> DataFrame:
    """Return every column's `inferred_type` and `missing_count`, computed over all rows."""
    inferred = (
        explode_cells(datasets.parsed_rows)
        .groupBy(*COLUMN_KEYS)
        .agg(
            expr(f"{csv_text.inferred_type('field')} AS inferred_type"),
            expr("count(*) - count(field) AS missing_count"),
        )
    )
    return datasets.column_names.join(inferred, COLUMN_KEYS, "left").fillna(
        {"inferred_type": "string", "missing_count": 0}
    )


def preview(datasets: Datasets, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `num_rows` rows of every dataset as text, with '' for missing fields."""
    # Spark applies a row_number limit before the shuffle too, so a large upload shuffles only a few rows per task.
    row_no = row_number().over(Window.partitionBy(*UPLOAD_KEYS).orderBy("line_no"))
    first_rows = datasets.parsed_rows.withColumn("row_no", row_no).filter(
        f"row_no <= {num_rows}"
    )
    cells_sql = f"transform(fields, f -> coalesce({csv_text.value('f')}, '')) AS cells"
    return first_rows.join(datasets.headers, UPLOAD_KEYS).selectExpr(
        "upload_id", "row_no", "line_no", "column_names", cells_sql
    )
