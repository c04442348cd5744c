"""Read CSV files into typed DataFrames and write DataFrames as CSV.

Large files are split across tasks, quoted fields may contain line breaks, and a malformed record never affects another.
Records end in LF or CRLF, or in a bare CR if all files use it. Each file's columns are matched by its own header names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    substr,
    substring_index,
    translate,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from prepspark.errors import InputError
from prepspark.functions import csv_text
from prepspark.functions.names import deduplicate_names
from prepspark.functions.sql import array, quoted, text
from prepspark.operators.skew import KeySalting
from prepspark.session import with_codegen_barrier
from prepspark.settings import BROADCAST_BYTES
from prepspark.sources.csv_records import whole_records
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_small_table

OK = "ok"
BLANKED = "blanked"
SKIPPED_STATUSES = ("header", "empty")
QUARANTINED_STATUSES = ("broken", "overlong", "bad_value")

_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is part of the field.
_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_PARTS_FOLDER = "parts_of"
_FILE_LAYOUT_SCHEMA = (
    "path STRING, records BIGINT, header STRING, width INT, places ARRAY<INT>"
)


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files.

    Attributes:
        schema: the columns to load. If a file's first record contains none of their names, its columns are matched
            by position. If omitted, names come from the headers and types are inferred from all rows.
        known_types: types that override the inferred ones, matched by column name.
        misfit_share: the fraction of non-numeric values allowed in a column inferred as numeric. These values are
            set to null and reported, and their rows are kept. By default a single one makes it a string column.
        bare_returns: whether all files use bare CR line endings. A CR inside quotes is then loaded as LF. This is
            auto-detected for small files. Set it for large files, which would first be read as one line each.
    """

    schema: StructType | None = None
    known_types: StructType | None = None
    misfit_share: float = 0.0
    bare_returns: bool = False


class _CarriageReturnLineEndings(InputError):
    """The files were split on line feeds, but all of them use bare carriage returns as line endings."""


@dataclass(frozen=True)
class ValidatedLines:
    """CSV lines with a `status`, the first `bad_field` and, for valid lines, the typed `record`.

    Materialize or cache them before filtering by status, otherwise Spark repeats the parsing in the filter.
    """

    table: DataFrame
    header_warnings: Sequence[str] = ()

    def rows(self) -> DataFrame:
        return self.table.filter(col("status").isin(OK, BLANKED)).select("record.*")

    def quarantine(self) -> DataFrame:
        """Return the rejected and partially loaded lines with their source, raw text and `reason`."""
        invalid_df = self.table.filter(
            col("status").isin(BLANKED, *QUARANTINED_STATUSES)
        )
        return invalid_df.drop("record").withColumnRenamed("status", "reason")

    def warnings(self) -> list[str]:
        counts = dict(sorted(self.quarantine().groupBy("reason").count().collect()))
        blanked = (
            [f"Lines loaded with a gap for a misfit: {counts.pop(BLANKED):,}"]
            if BLANKED in counts
            else []
        )
        return [
            *self.header_warnings,
            *blanked,
            *(f"Lines quarantined as {reason}: {n:,}" for reason, n in counts.items()),
        ]

    def without_good_text(self) -> ValidatedLines:
        """Null out the raw text of valid lines, which halves the storage size."""
        return replace(
            self,
            table=self.table.withColumn(
                "line_text", expr(f"IF(status = '{OK}', NULL, line_text)")
            ),
        )

    def materialized(self) -> ValidatedLines:
        return replace(
            self, table=materialize(self.without_good_text().table, "csv-lines")
        )


def validate_lines(lines: DataFrame, schema: StructType) -> ValidatedLines:
    """Validate each record in `line_text` independently against the schema. Other columns are passed through.

    The status is the first match among header, empty, broken, overlong, bad_value and ok. Missing-value
    tokens and the absent fields of short lines become null.
    """
    parsed_df = lines.selectExpr(
        "*",
        f"line_text = {text(','.join(schema.names))} AS is_header",
        f"{csv_text.fields('line_text')} AS fields",
        f"{len(schema)} AS width",
    )
    return _validate_fields(
        parsed_df,
        lines.columns,
        schema,
        [f"get(fields, {i})" for i in range(len(schema))],
    )


def validate_records(records: DataFrame, options: CsvOptions) -> ValidatedLines:
    """Validate the output of `whole_records`, matching each file's columns by name. Absent columns become null."""
    spark = records.sparkSession
    is_non_empty = f"NOT {csv_text.is_empty('line_text')}"
    first_line = expr(
        f"min_by(line_text, struct(block, position)) FILTER (WHERE {is_non_empty}) AS first_line"
    )
    file_stats_df = (
        records.groupBy("path", "file_name")
        .agg(first_line, count("*").alias("records"))
        .dropna()
    )
    # Collects only one row per file, comparable to the file listing Spark has already built.
    files = sorted(
        file_stats_df.withColumn("names", expr(csv_text.fields("first_line"))).collect()
    )
    _check_line_endings(files)
    names, layouts, warnings = _match_headers(files, options.schema)

    layouts_df = create_small_table(spark, layouts, _FILE_LAYOUT_SCHEMA)
    if sum(
        len(file.path) + len(file.first_line) + 8 * len(names) for file in files
    ) <= BROADCAST_BYTES.of(spark):
        joined_df = records.join(broadcast(layouts_df), "path", "left")
    else:
        joined_df = KeySalting.from_counts(layouts_df, ["path"], "records").join(
            records, layouts_df, ["path"], "left"
        )
    parsed_df = joined_df.selectExpr(
        "*",
        "line_text <=> header AS is_header",
        f"{csv_text.fields('line_text')} AS fields",
    )
    field_exprs = [f"get(fields, places[{i}])" for i in range(len(names))]
    schema = options.schema or _infer_schema(parsed_df, field_exprs, names, options)
    lenient = options.schema is None and options.misfit_share > 0
    return replace(
        _validate_fields(
            parsed_df, ["file_name", "line_text"], schema, field_exprs, lenient
        ),
        header_warnings=warnings,
    )


def read_csv(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> ValidatedLines:
    """Parse a CSV file, folder or glob once and materialize the result. Raises `InputError` if it is unreadable."""
    try:
        line_sep = "\r" if options.bare_returns else "\n"
        lines = lines_with_file_names(
            spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
        )
        return validate_records(whole_records(lines), options).materialized()
    except _CarriageReturnLineEndings:
        return read_csv(spark, path, replace(options, bare_returns=True))
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise InputError(
            f"Could not read {path}: {cause.strip().splitlines()[0]}"
        ) from error


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame as UTF-8 CSV files, each with a header, and return the rows read back from them."""
    # With a single column, an unquoted null would produce an empty line, which readers skip.
    df.write.options(**_DIALECT).csv(
        folder, nullValue="", emptyValue="", quoteAll=len(df.columns) == 1
    )
    reader = df.sparkSession.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
    raw_df = reader.csv(
        folder,
        schema=StructType([StructField(name, StringType()) for name in df.columns]),
    )
    return raw_df.selectExpr(
        *(
            f"CAST({csv_text.value(quoted(c))} AS {dtype}) AS {quoted(c)}"
            for c, dtype in df.dtypes
        )
    )


def lines_with_file_names(text_df: DataFrame) -> DataFrame:
    """Select `path`, `file_name`, `block` and `line_text` from a batch or streaming text source.

    Part files written by `write_lines` are reported under their original file name.
    """
    folder = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    prefix = f"{_PARTS_FOLDER}=~"
    original_name = url_decode(
        F.replace(substr(folder, lit(len(prefix) + 1)), lit("~"), lit("%"))
    )
    physical_name = _uri_decode(col("_metadata.file_name"))
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        when(folder.startswith(prefix), original_name)
        .otherwise(physical_name)
        .alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def write_lines(
    lines: DataFrame,
    folder: str,
    *partition_by: str,
    order: str,
    header: str | None = None,
) -> None:
    """Write `line_text` partitioned by `file_name`, without a shuffle or forcing a whole file through one task.

    Each part file is sorted by the `order` column and starts with the text of the `header` column, if given.
    """

    def flag_part_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in filter(len, batches):
            file_names = batch["file_name"].dictionary_encode()
            starts_part = np.zeros(len(batch), bool)
            first_indices = np.unique(file_names.indices, return_index=True)[1]
            starts_part[first_indices] = [
                name not in seen for name in file_names.dictionary.to_pylist()
            ]
            seen.update(file_names.dictionary.to_pylist())
            yield batch.append_column("starts_part", pa.array(starts_part))

    output_df = lines.withColumn("is_header", lit(False))
    if header:
        flagged_df = lines.mapInArrow(
            flag_part_starts, f"{lines.schema.toDDL()}, starts_part BOOLEAN"
        )
        output_df = flagged_df.withColumn(
            "is_header",
            expr("explode(IF(starts_part, array(true, false), array(false)))"),
        )
        output_df = output_df.withColumn(
            "line_text", expr(f"IF(is_header, {quoted(header)}, line_text)")
        )
    # Percent-encode with a tilde instead of %, since a tilde has no special meaning in paths, URIs or globs.
    escaped_name = F.replace(
        translate(url_encode("file_name"), "%", "~"), lit("*"), lit("~2A")
    )
    partition_columns = [*partition_by, _PARTS_FOLDER]
    keyed_df = output_df.withColumn(_PARTS_FOLDER, concat(lit("~"), escaped_name))
    sorted_df = keyed_df.sortWithinPartitions(
        *partition_columns, desc("is_header"), order
    )
    sorted_df.select(*partition_columns, "line_text").write.partitionBy(
        *partition_columns
    ).text(folder)


def _validate_fields(
    df: DataFrame,
    passthrough: Sequence[str],
    schema: StructType,
    field_exprs: Sequence[str],
    lenient: bool = False,
) -> ValidatedLines:
    """Cast the parsed fields to the schema and assign each line a status.

    `df` must have `line_text`, `is_header`, `fields` and the expected field count `width`.
    `field_exprs` holds one SQL expression per schema column.
    """
    indices = range(len(schema))
    raw_df = with_codegen_barrier(
        df.selectExpr(
            "*", *(f"{csv_text.value(field_exprs[i])} AS raw{i}" for i in indices)
        )
    )
    typed_df = raw_df.selectExpr(
        "*",
        *(
            f"{csv_text.typed(f'raw{i}', schema[i].dataType)} AS typed{i}"
            for i in indices
        ),
    )
    cast_checks = " ".join(
        f"WHEN raw{i} IS NOT NULL AND typed{i} IS NULL THEN {text(schema[i].name)}"
        for i in indices
    )
    validated_df = (
        with_codegen_barrier(typed_df)
        .selectExpr("*", f"CASE {cast_checks} END AS misfit")
        .selectExpr(
            "*",
            f"""CASE
            WHEN is_header THEN 'header'
            WHEN {csv_text.is_empty("line_text")} THEN 'empty'
            WHEN fields IS NULL THEN 'broken'
            WHEN size(fields) > width THEN 'overlong'
            WHEN misfit IS NOT NULL THEN '{BLANKED if lenient else "bad_value"}'
            ELSE '{OK}'
        END AS status""",
        )
    )
    record_fields = ", ".join(f"typed{i} AS {quoted(schema[i].name)}" for i in indices)
    return ValidatedLines(
        validated_df.selectExpr(
            *map(quoted, passthrough),
            "status",
            f"IF(status IN ('bad_value', '{BLANKED}'), misfit, NULL) AS bad_field",
            f"IF(status IN ('{OK}', '{BLANKED}'), struct({record_fields}), NULL) AS record",
        )
    )


def _infer_schema(
    df: DataFrame, field_exprs: Sequence[str], names: Sequence[str], options: CsvOptions
) -> StructType:
    """Infer the types of the named columns by evaluating `field_exprs` on every data row."""
    data_df = df.filter(f"NOT is_header AND NOT {csv_text.is_empty('line_text')}")
    long_df = data_df.selectExpr(
        f"posexplode(IF(array_size(fields) <= width, {array(field_exprs)}, NULL)) AS (place, raw)"
    )
    type_expr = expr(csv_text.inferred_type("field", options.misfit_share))
    type_names = dict(
        long_df.withColumn("field", expr(csv_text.value("raw")))
        .groupBy("place")
        .agg(type_expr)
        .collect()
    )
    inferred_types = {
        name: _INFERRED_TYPES[type_names.get(i, "string")]
        for i, name in enumerate(names)
    }
    overrides = {field.name: field.dataType for field in options.known_types or ()}
    return StructType(
        [
            StructField(name, overrides.get(name, dtype))
            for name, dtype in inferred_types.items()
        ]
    )


def _uri_decode(name: Column) -> Column:
    return coalesce(try_url_decode(F.replace(name, lit("+"), lit("%2B"))), name)


def _check_line_endings(files: Sequence[Row]) -> None:
    """Raise if a file's first record has an unquoted line break, which means the wrong line separator was used."""
    unsplit_files = [
        file
        for file in files
        if {"\r", "\n"}.intersection("".join(file.first_line.split('"')[::2]))
    ]
    if (
        unsplit_files
        and len(unsplit_files) == len(files)
        and all("\r" in file.first_line for file in unsplit_files)
    ):
        raise _CarriageReturnLineEndings(
            f"The lines of {unsplit_files[0].file_name} end in a bare carriage return"
        )
    if unsplit_files:
        raise InputError(
            f"The lines of {unsplit_files[0].file_name} don't end like those of the other files"
        )


def _match_headers(
    files: Sequence[Row], schema: StructType | None
) -> tuple[list[str], list[tuple], list[str]]:
    """Return the column names, one `_FILE_LAYOUT_SCHEMA` row per file, and warnings about mismatched columns."""
    headers = {}
    names = dict.fromkeys(schema.names if schema else ())
    for file in files:
        file_columns = deduplicate_names(
            name or f"column_{i}" for i, name in enumerate(file.names or (), 1)
        )
        if names.keys() & file_columns or file_columns and not names:
            headers[file.path] = file_columns
            names |= {} if schema else dict.fromkeys(file_columns)
        elif not schema:
            problem = (
                "shares no column with the other files"
                if file_columns
                else "has an unclosed or misplaced quote"
            )
            raise InputError(f"The header of {file.file_name} {problem}")
    if not names:
        raise InputError("The input has no file with a header line")

    layouts, mismatches = [], {}
    for file in files:
        file_columns = {name: i for i, name in enumerate(headers.get(file.path, names))}
        header = file.first_line if file.path in headers else ",".join(names)
        layouts.append(
            (
                file.path,
                file.records,
                header,
                len(file_columns),
                [file_columns.get(name, -1) for name in names],
            )
        )
        for kind, columns in (
            ("lacks", names.keys() - file_columns),
            ("has the unknown", file_columns.keys() - names),
        ):
            if columns:
                mismatches.setdefault(
                    f"{kind} columns {sorted(columns)}", file.file_name
                )
    return (
        deduplicate_names(names),
        layouts,
        [f"{file_name} {mismatch}" for mismatch, file_name in mismatches.items()],
    )
