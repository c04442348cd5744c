"""Row, cell and column views over the lines of many uploaded CSV files.

Every upload has its own schema, so a row is stored as an array of fields. This lets one set of jobs process any
number of uploads and distribute a very large one across many tasks. Column metadata is also joined to an
upload's rows as an array; rows are only exploded into cells right before an aggregation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType

from prepspark.functions import csv_text, formulas
from prepspark.operators.skew import KeySalting
from prepspark.sources.scratch import materialize

UPLOAD_KEYS = ["upload_id"]
ROW_KEYS = ["upload_id", "line_no"]
COLUMN_KEYS = ["upload_id", "column_no"]


def field_at_sql(column_no: str) -> str:
    """Return SQL for a row's field at a 1-based column number, or null if it is missing."""
    return csv_text.value(f"get(fields, {column_no} - 1)")


def parse_number_sql(field: str) -> str:
    """Return SQL that casts a numeric column's field to a double. Adding zero turns -0.0 into 0.0."""
    return f"(try_cast({field} AS DOUBLE) + 0D)"


def collect_per_upload(
    per_column: DataFrame, output_col: str, *value_cols: str
) -> DataFrame:
    """Collect a per-column table into one struct array `output_col` per upload, sorted by `column_no`."""
    return per_column.groupBy(*UPLOAD_KEYS).agg(
        sort_array(collect_list(struct("column_no", *value_cols))).alias(output_col)
    )


def explode_cells(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per cell with its raw `field`, or null if it is missing."""
    exploded = rows.selectExpr(
        *ROW_KEYS, *extra_cols, "posexplode_outer(fields) AS (place, field)"
    )
    return exploded.selectExpr(
        *ROW_KEYS,
        *extra_cols,
        "place + 1 AS column_no",
        f"{csv_text.value('field')} AS field",
    )


class UploadTables:
    """One logical table per upload: materialized `rows` with an array of `fields`, and `column_names` by `column_no`.

    A column is numeric if all its values are numbers. `few_uploads` means the set of upload ids can be broadcast.
    """

    def __init__(
        self,
        rows: DataFrame,
        column_names: DataFrame,
        salting: KeySalting,
        can_broadcast_ids: bool = False,
    ):
        self.rows = rows
        self.column_names = column_names
        self.spread = salting
        self.few_uploads = can_broadcast_ids

    def attach(
        self, rows: DataFrame, per_upload: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows with a table that has one row per upload."""
        return self.spread.join(rows, per_upload, UPLOAD_KEYS, how, salt="line_no")

    def among(
        self, rows: DataFrame, uploads: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Filter rows to the given uploads, or exclude them with `left_anti`. Ids in `uploads` must be unique."""
        ids = uploads.select(*UPLOAD_KEYS)
        return (
            rows.join(broadcast(ids), UPLOAD_KEYS, how)
            if self.few_uploads
            else self.attach(rows, ids, how)
        )

    def narrowed(self, uploads: DataFrame) -> UploadTables:
        """Prune the tables to the given uploads, but only if that needs no shuffle. Ids in `uploads` must be unique."""
        if not self.few_uploads:
            return self
        return UploadTables(
            self.among(self.rows, uploads),
            self.column_names,
            self.spread,
            self.few_uploads,
        )

    @cached_property
    def large(self) -> UploadTables | None:
        """The tables of the uploads that are too large for one task, if there are any."""
        if self.spread.lanes is None:
            return None
        return UploadTables(
            self.spread.split(self.rows)[1],
            self.spread.split(self.column_names)[1],
            self.spread,
        )

    @cached_property
    def columns(self) -> DataFrame:
        """A materialized table of each column's name, type, row and missing counts and, if numeric, moments and range."""
        parsed_cells = explode_cells(self.rows).selectExpr(
            "*", f"{csv_text.typed('field', DoubleType())} AS x"
        )
        stats = parsed_cells.groupBy(*COLUMN_KEYS).agg(
            expr("count(*) AS row_count"),
            expr("count(*) - count(field) AS missing_count"),
            expr("count(x) = count(field) AS is_numeric"),
            expr(
                f"IF(count(x) = count(field), {formulas.mean('x')}, NULL) AS mean_value"
            ),
            expr("IF(count(x) = count(field), stddev_samp(x), NULL) AS std_value"),
            expr("IF(count(x) = count(field), stddev_pop(x), NULL) AS deviation"),
            expr(
                f"IF(count(x) = count(field), coalesce({formulas.skewness('x')}, 0D), NULL) AS skewness"
            ),
            expr("IF(count(x) = count(field), min(x), NULL) AS minimum"),
            expr("IF(count(x) = count(field), max(x), NULL) AS maximum"),
        )
        columns = self.column_names.join(stats, COLUMN_KEYS, "left")
        return materialize(
            columns.fillna({"row_count": 0, "missing_count": 0, "is_numeric": True}),
            "columns",
        )

    @cached_property
    def value_counts(self) -> DataFrame:
        """A materialized table of every column's distinct values with their `value_count`."""
        grouped = (
            self.cells(self.rows)
            .filter("field IS NOT NULL")
            .groupBy(*COLUMN_KEYS, "number_value", "text_value")
        )
        return materialize(grouped.agg(count("*").alias("value_count")), "value-counts")

    def cells(self, rows: DataFrame, columns: DataFrame | None = None) -> DataFrame:
        """Explode rows into cells of `columns` (default: all), with `number_value` if numeric, else `text_value`."""
        column_types = collect_per_upload(
            self.columns if columns is None else columns, "columns", "is_numeric"
        )
        cells = self.attach(rows, column_types).selectExpr(
            *ROW_KEYS, "fields", "inline(columns)"
        )
        typed = cells.selectExpr(
            *ROW_KEYS,
            "column_no",
            "is_numeric",
            f"{field_at_sql('column_no')} AS field",
        ).withColumn(
            "number_value", expr(f"IF(is_numeric, {parse_number_sql('field')}, NULL)")
        )
        return typed.withColumn(
            "text_value", expr("IF(number_value IS NULL, field, NULL)")
        ).drop("is_numeric")


class Datasets(UploadTables):
    """Datasets parsed from a table of `upload_id`, `line_no` and `line_text`.

    Line 0 is the header, with columns numbered from 1; if it is missing, empty or malformed there is no dataset.
    The remaining lines become rows unless they are empty, malformed or have too many fields.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines
        self.spread = KeySalting.measure(lines, UPLOAD_KEYS)
        self.few_uploads = False

    @classmethod
    def parsed_once(cls, lines: DataFrame) -> Datasets:
        """Create datasets with materialized `data_lines`, for jobs that need both invalid lines and valid rows."""
        datasets = cls(lines)
        datasets.data_lines = materialize(datasets.data_lines, "lines")
        datasets.rows = datasets.parsed_rows
        return datasets

    @cached_property
    def split_lines(self) -> DataFrame:
        """The non-empty lines split into `fields`, which is null if the line is malformed."""
        non_empty = self._lines.filter(f"NOT {csv_text.is_empty('line_text')}")
        return non_empty.selectExpr(
            *ROW_KEYS, f"{csv_text.fields('line_text')} AS fields"
        )

    @cached_property
    def headers(self) -> DataFrame:
        header_lines = self.split_lines.filter("line_no = 0 AND fields IS NOT NULL")
        return header_lines.selectExpr(
            "upload_id", "fields AS column_names", "size(fields) AS column_count"
        )

    @cached_property
    def column_names(self) -> DataFrame:
        exploded = self.headers.selectExpr(
            "upload_id", "posexplode(column_names) AS (place, column_name)"
        )
        return exploded.selectExpr("upload_id", "place + 1 AS column_no", "column_name")

    @cached_property
    def data_lines(self) -> DataFrame:
        """The lines after the header; `is_row` is false if a line is malformed or has too many fields."""
        lines = self.attach(
            self.split_lines.filter("line_no > 0"), self.headers.drop("column_names")
        )
        return lines.selectExpr(
            "*", "coalesce(array_size(fields) <= column_count, false) AS is_row"
        )

    @cached_property
    def parsed_rows(self) -> DataFrame:
        """The valid rows, with one raw value per column in `fields`. Short lines are padded with empty fields."""
        fields_sql = f"{csv_text.padded('fields', 'column_count')} AS fields"
        return self.data_lines.filter("is_row").selectExpr(*ROW_KEYS, fields_sql)

    @cached_property
    def rows(self) -> DataFrame:
        """The parsed rows, materialized for jobs that read them more than once."""
        return materialize(self.parsed_rows, "rows")
