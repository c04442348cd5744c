"""Track each upload's columns across stages and serialize its table as CSV.

A *layout* lists each upload's columns with their `column_no`, `column_name`, `role` and `origin`, which is the
column's number in the uploaded file, or null if a stage created it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from prepspark.functions import csv_text
from prepspark.sources.scratch import materialize
from prepspark.uploads.datasets import (
    COLUMN_KEYS,
    ROW_KEYS,
    UPLOAD_KEYS,
    Datasets,
    field_at_sql,
    collect_per_upload,
)

# Column roles. Encoded categories and principal components are `DERIVED`: features that the rules don't clip or scale.
TARGET = "target"
SPARED = "spared"
FEATURE = "feature"
DERIVED = "derived"
IS_FEATURE = f"is_numeric AND role IN ('{FEATURE}', '{DERIVED}')"
IS_IDENTIFIER = "is_numeric AND endswith(column_name, '_id')"
LAYOUT_COLUMNS = [*COLUMN_KEYS, "column_name", "origin", "role"]
# Rows added by balancing share their base row's `line_no` and are distinguished by a `copy_no` starting at 1.
COPY_KEYS = [*ROW_KEYS, "copy_no"]


@dataclass(frozen=True)
class StageResult:
    """A stage's output: each upload's `strategy` or `skip_reason` in `outcomes`, and its new table unless skipped."""

    outcomes: DataFrame
    rows: DataFrame
    layout: DataFrame


def with_column_roles(
    datasets: Datasets, targets: DataFrame, is_passthrough: str = IS_IDENTIFIER
) -> DataFrame:
    """Return the columns, with `origin` and `role`, of the uploads in `targets` (`upload_id`, `target_no`)."""
    role_sql = f"CASE WHEN column_no = target_no THEN '{TARGET}' WHEN {is_passthrough} THEN '{SPARED}' ELSE '{FEATURE}' END"
    columns = datasets.columns.join(
        targets.select("upload_id", "target_no"), UPLOAD_KEYS
    )
    return columns.withColumns(
        {"origin": col("column_no"), "role": expr(role_sql)}
    ).drop("target_no")


def reorder_columns(
    join_rows: Callable[[DataFrame], DataFrame], columns: DataFrame, *order_by: str
) -> tuple[DataFrame, DataFrame]:
    """Sort `columns` by the `order_by` SQL expressions and return the rebuilt rows and their materialized layout.

    Each column reads the field at `source_no`. A column with a `code` is a 0/1 indicator of whether that field matches.
    `join_rows` joins a per-upload table to the rows, so that a stage needs to join them only once.
    """
    column_no = row_number().over(
        Window.partitionBy(*UPLOAD_KEYS).orderBy(*map(expr, order_by))
    )
    layout = materialize(
        columns.withColumn("column_no", column_no).select(
            *LAYOUT_COLUMNS, "source_no", "code"
        ),
        "layout",
    )
    source_sql = field_at_sql("c.source_no")
    field_sql = f"IF(c.code IS NULL, {source_sql}, IF({source_sql} <=> string(c.code), '1', '0'))"
    is_identity = "forall(layout, c -> c.code IS NULL AND c.source_no = c.column_no)"
    column_mappings = collect_per_upload(
        layout, "layout", "source_no", "code"
    ).selectExpr(
        "upload_id",
        "size(layout) AS new_width",
        f"IF({is_identity}, NULL, layout) AS layout",
    )
    fields_sql = f"IF(layout IS NULL, slice(fields, 1, coalesce(new_width, 0)), transform(layout, c -> {field_sql})) AS fields"
    return join_rows(column_mappings).selectExpr(*COPY_KEYS, fields_sql), layout.select(
        LAYOUT_COLUMNS
    )


def to_csv_lines(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Serialize rows and each upload's `column_names` as CSV records. Line 0 is the header.

    All uploads share one table, since a folder per upload would create millions of small files. Files are sorted,
    so that reading one upload skips most of them. Fields that no step changed keep their original text.
    """
    header_rows = headers.selectExpr(
        "upload_id", "0L AS line_no", "0L AS copy_no", "column_names AS fields"
    )
    records = header_rows.union(
        rows.selectExpr(*COPY_KEYS, f"transform(fields, f -> {csv_text.value('f')})")
    )
    is_single_empty_field = "size(fields) = 1 AND coalesce(get(fields, 0), '') = ''"
    line_sql = f"""IF({is_single_empty_field}, '""', {csv_text.record("fields")}) AS line_text"""
    return records.selectExpr(*COPY_KEYS, line_sql).sortWithinPartitions(*COPY_KEYS)
