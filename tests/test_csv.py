"""Tests for reading and writing CSV. All malformed input is synthetic."""

from __future__ import annotations

import csv
import math
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.types import DoubleType, StructField, StructType

from prepspark import InputError, load_csv
from prepspark.functions import csv_text
from prepspark.sources.csv_files import CsvOptions, validate_lines, read_csv, write_csv
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_small_table
from tests.support import values


def parse_csv_strict(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


def test_field_splitting_matches_strict_parser_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a," ', repeat=length)
    ]
    fields_df = create_small_table(spark, zip(lines), "line STRING").selectExpr(
        "line", csv_text.fields("line")
    )
    assert dict(fields_df.collect()) == {line: parse_csv_strict(line) for line in lines}


def test_long_fields_and_lines_are_not_truncated(spark):
    lines = ['"' + 'a""' * 200_000 + '"', ",".join(['"a"'] * 50_000)]
    df = create_small_table(spark, enumerate(lines), "id INT, line STRING")
    assert values(df.selectExpr("id", f"{csv_text.fields('line')} AS f"), "f") == [
        ['a"' * 200_000],
        ["a"] * 50_000,
    ]


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    path = tmp_path / "my data [1].csv"
    path.write_text(
        "\ufeffn,n,,flag,gappy,late\r\n\r\n1,1.5,007,true,1,1\r\n2,2,8,False,NA,1d\r\n",
        newline="",
    )
    df = read_csv(spark, str(tmp_path)).rows()
    assert df.columns == ["n", "n_2", "column_3", "flag", "gappy", "late"]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "bigint",
        "boolean",
        "double",
        "string",
    ]
    assert sorted(map(tuple, df.collect())) == [
        (1, 1.5, 7, True, 1, "1"),
        (2, 2, 8, False, None, "1d"),
    ]


@pytest.mark.parametrize(
    ("share", "kind", "reported"), [(0, "string", 0), (0.02, "bigint", 1)]
)
def test_type_inference_preserves_all_rows(spark, tmp_path, share, kind, reported):
    (tmp_path / "a+b c.csv").write_text("\n".join(["n", *map(str, range(99)), "1O0"]))
    parsed = read_csv(spark, str(tmp_path), CsvOptions(misfit_share=share))
    assert (parsed.rows().dtypes, parsed.rows().count()) == ([("n", kind)], 100)
    assert [tuple(row) for row in parsed.quarantine().collect()] == [
        ("a+b c.csv", "1O0", "blanked", "n")
    ] * reported


def test_multiline_fields_load_and_unclosed_quote_quarantines_one_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,note,x\n1,"two\nlines",5\n2,"cut\n3,ok,6\n4,"a, b",7\n5,"cut\n6,last,8\n'
    )
    parsed = read_csv(spark, str(tmp_path))
    expected = [(1, "two\nlines", 5), (3, "ok", 6), (4, "a, b", 7), (6, "last", 8)]
    assert sorted(map(tuple, parsed.rows().collect())) == expected
    assert parsed.warnings() == ["Lines quarantined as broken: 2"]


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": 1_500,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_export_round_trips_across_input_splits(spark, tmp_path, tiny_splits):
    texts = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('a",\n\r', repeat=length)
    ]
    rows = [
        (text, i, texts[-i]) for i, text in enumerate([*texts, "plain line\n" * 500])
    ]
    write_csv(
        create_small_table(spark, rows, "a STRING, id BIGINT, b STRING").coalesce(2),
        str(tmp_path / "out"),
    )
    parsed = read_csv(spark, str(tmp_path / "out"))
    assert [tuple(row) for row in parsed.rows().orderBy("id").collect()] == rows
    assert parsed.warnings() == []


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_columns_are_aligned_by_each_file_header(
    spark, tmp_path, job_dir, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, content in {
        "a": "age,fare\n1,2.5\n",
        "b": "fare,age\r\n4.5,3\r\n",
        "c": "age\n5\n",
        "d": "\n",
    }.items():
        (input_dir / f"{name}.csv").write_text(content, newline="")
    result = load_csv(spark, str(input_dir), job_dir).or_raise()
    assert sorted(map(tuple, result.dataset.collect())) == [
        (1, 2.5),
        (3, 4.5),
        (5, None),
    ]
    assert result.version.read_records("status")[0]["warnings"] == [
        "c.csv lacks columns ['fare']"
    ]

    (input_dir / "e.csv").write_text("7,8\n")
    failed = load_csv(spark, str(input_dir), job_dir)
    assert "e.csv" in failed.version.read_records("status")[0]["errors"][
        0
    ] and not failed.version.holds("dataset")


@pytest.mark.parametrize("announced", [False, True])
def test_cr_line_endings_load_only_if_all_files_use_them(
    spark, tmp_path, tiny_splits, announced
):
    rows = [(i, "two\nlines") for i in range(300)]
    options = CsvOptions(bare_returns=announced)
    (tmp_path / "a.csv").write_text(
        '"id",note\r' + "".join(f'{n},"two\rlines"\r' for n, _ in rows), newline=""
    )
    assert (
        sorted(map(tuple, read_csv(spark, str(tmp_path), options).rows().collect()))
        == rows
    )

    (tmp_path / "b.csv").write_text("id,note\n1,x\n")
    with pytest.raises(InputError, match="don't end like"):
        read_csv(spark, str(tmp_path), options)


@pytest.mark.parametrize(
    ("name", "content"),
    [("a.csv", b""), ("a.csv", b'"open\n1'), ("a.csv.gz", b"no gzip")],
)
def test_unreadable_files_raise_input_error(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(InputError):
        read_csv(spark, str(tmp_path))


def test_export_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a", \\\n\r#é', repeat=length)
    ]
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456789)
    rows = [
        (text, i, math.pi * 10.0 ** (i % 600 - 300), timestamp)
        for i, text in enumerate(texts)
    ]
    df = create_small_table(
        spark, rows, "text STRING, id INT, x DOUBLE, at TIMESTAMP_NTZ"
    )
    assert [
        tuple(row)
        for row in write_csv(df, str(tmp_path / "out")).orderBy("id").collect()
    ] == rows


def test_single_column_export_preserves_nulls(spark, tmp_path):
    written_df = write_csv(
        create_small_table(spark, zip([1, None, 2]), "x INT"), str(tmp_path / "out")
    )
    assert values(written_df, "x", "x") == [None, 1, 2]


def test_line_validation_codegen_stays_within_jit_method_size_limit(spark):
    schema = StructType([StructField(f"c{i}", DoubleType()) for i in range(12)])
    lines_df = spark.range(3).selectExpr(
        "array_join(array_repeat(string(id), 12), ',') AS line_text"
    )
    plan = validate_lines(lines_df, schema).table._jdf.queryExecution().executedPlan()

    stages = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
        plan
    )

    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        <= 8000
    )


def test_records_materialized_by_one_task_are_read_in_multiple_partitions(spark):
    records_df = materialize(
        spark.range(0, 120_000, 1, 1).selectExpr("sha2(string(id), 512) AS line_text"),
        "records",
    )

    partition_sizes = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )

    assert (
        sum(row["count"] for row in partition_sizes) == 120_000
        and len(partition_sizes) > 1
    )
