"""Column profiles, histograms and quality scores, computed for all uploads in one batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from prepspark.functions import csv_text, formulas, quality
from prepspark.functions.rounding import ratio_sql
from prepspark.functions.sql import array
from prepspark.operators.charts import NUM_BARS, bin_index_sql
from prepspark.operators.profile import MAX_TARGET_CLASSES
from prepspark.operators.quantiles import (
    QUARTILE_PROBABILITIES,
    compute_group_quartiles,
)
from prepspark.sources.scratch import materialize_parts
from prepspark.uploads.column_blocks import COLUMN_STATS_SCHEMA, measure_blocks
from prepspark.uploads.datasets import (
    COLUMN_KEYS,
    UPLOAD_KEYS,
    Datasets,
    UploadTables,
    field_at_sql,
    collect_per_upload,
    parse_number_sql,
)

IS_TARGET_CANDIDATE = f"distinct_count BETWEEN 2 AND {MAX_TARGET_CLASSES}"
# Maximum number of a small upload's columns that a task holds in memory at once.
_COLUMNS_PER_BLOCK = 16
_CLASS_AGGREGATES = (
    "count(*) AS distinct_count",
    f"{ratio_sql('max(value_count)', 'min(value_count)', 2)} AS imbalance_ratio",
    "min(struct(-value_count, text_value)).text_value AS top_value",
)


def compute_class_stats(tables: UploadTables) -> DataFrame:
    """Return the column metadata with `distinct_count`, `imbalance_ratio` and, for text columns, `top_value`."""
    class_stats = tables.value_counts.groupBy(*COLUMN_KEYS).agg(
        *map(expr, _CLASS_AGGREGATES)
    )
    return tables.columns.join(class_stats, COLUMN_KEYS, "left").fillna(
        {"distinct_count": 0}
    )


def profile_columns(tables: UploadTables) -> DataFrame:
    """Profile each column, including the statistics from `compute_class_stats`.

    Numeric columns also get quartiles, `outlier_count` and `is_indicator` (all values are 0 or 1).
    """
    values = tables.value_counts.withColumnRenamed("number_value", "x")
    quartiles = compute_group_quartiles(
        values, COLUMN_KEYS, tables.spread, "value_count"
    )
    agg_exprs = (
        *_CLASS_AGGREGATES,
        *(f"max({name}) AS {name}" for name in QUARTILE_PROBABILITIES),
        f"sum(IF({formulas.is_outlier('x', 'q1', 'q3')}, value_count, 0)) AS outlier_count",
        "every(x IN (0, 1)) AS is_indicator",
        "min(struct(-value_count, x)).x AS top_number",
    )
    stats = (
        tables.spread.join(values, quartiles, COLUMN_KEYS, "left")
        .groupBy(*COLUMN_KEYS)
        .agg(*map(expr, agg_exprs))
    )
    columns = tables.columns.join(stats, COLUMN_KEYS, "left").fillna(
        {"distinct_count": 0}
    )
    return columns.withColumn(
        "outlier_count", expr("IF(is_numeric, coalesce(outlier_count, 0), NULL)")
    )


def compute_column_stats(tables: UploadTables) -> DataFrame:
    """Compute and materialize the column profiles.

    Small uploads are shuffled once and profiled in column blocks, which also produces the `bar_counts` and
    `bar_texts` for their charts. Only large uploads are exploded into cells, and their bar columns are null.
    """
    rows, large_tables = tables.rows, tables.large
    part_builders = [
        lambda: _profile_in_blocks(
            tables.spread.split(rows)[0], tables.spread.split(tables.column_names)[0]
        )
    ]
    if large_tables is not None:
        null_bar_exprs = [
            "CAST(NULL AS ARRAY<BIGINT>) AS bar_counts",
            "CAST(NULL AS ARRAY<STRING>) AS bar_texts",
        ]
        part_builders.append(
            lambda: profile_columns(large_tables).selectExpr("*", *null_bar_exprs)
        )
    return materialize_parts(rows.sparkSession, "figures", *part_builders)


def _profile_in_blocks(rows: DataFrame, column_names: DataFrame) -> DataFrame:
    block_starts_sql = (
        f"explode(sequence(1, size(fields), {_COLUMNS_PER_BLOCK})) AS first_no"
    )
    exploded = rows.filter("size(fields) > 0").selectExpr(
        "upload_id", "fields", block_starts_sql
    )
    blocks = exploded.withColumn(
        "fields", F.slice("fields", "first_no", _COLUMNS_PER_BLOCK)
    )
    sorted_blocks = blocks.repartition("upload_id", "first_no").sortWithinPartitions(
        "upload_id", "first_no"
    )
    columns = column_names.join(
        sorted_blocks.mapInArrow(measure_blocks, COLUMN_STATS_SCHEMA),
        COLUMN_KEYS,
        "left",
    )
    with_defaults = columns.fillna(
        {"row_count": 0, "missing_count": 0, "is_numeric": True, "distinct_count": 0}
    )
    derived_exprs = {
        "skewness": "IF(is_numeric AND row_count > 0, coalesce(skewness, 0D), NULL)",
        "outlier_count": "IF(is_numeric, coalesce(outlier_count, 0), NULL)",
        "imbalance_ratio": ratio_sql("most", "fewest", 2),
        "top_value": "get(bar_texts, 0)",
        "bar_counts": "coalesce(bin_counts, top_counts, array())",
    }
    stats = with_defaults.withColumns(
        {name: expr(sql) for name, sql in derived_exprs.items()}
    )
    return stats.drop("most", "fewest", "bin_counts", "top_counts")


def summarise_uploads(datasets: Datasets) -> DataFrame:
    """Count each dataset's rows, numeric and text columns, missing cells and duplicate rows.

    When detecting duplicates, numbers are compared by value and missing values are treated as equal.
    """
    field_sql = csv_text.value("f")
    values_sql = f"zip_with(fields, columns, (f, c) -> IF(c.is_numeric, string({parse_number_sql(field_sql)}), {field_sql})) AS values"
    rows = datasets.attach(
        datasets.rows, collect_per_upload(datasets.columns, "columns", "is_numeric")
    )
    distinct_counts = (
        rows.selectExpr("upload_id", values_sql)
        .distinct()
        .groupBy(*UPLOAD_KEYS)
        .agg(count("*").alias("different"))
    )
    shapes = datasets.columns.groupBy(*UPLOAD_KEYS).agg(
        expr("max(row_count) AS row_count"),
        expr("int(count_if(is_numeric)) AS numeric_count"),
        expr("int(count_if(NOT is_numeric)) AS text_count"),
        expr("sum(missing_count) AS missing_cells"),
    )
    duplicates_sql = "row_count - coalesce(different, 0) AS duplicate_rows"
    return shapes.join(distinct_counts, UPLOAD_KEYS, "left").selectExpr(
        *shapes.columns, duplicates_sql
    )


def with_bin_ranges(columns: DataFrame) -> DataFrame:
    """Add the `start` and `span` of each numeric column's histogram. Constant columns are centred in a unit range."""
    start_sql = "IF(minimum = maximum, minimum - 0.5D, minimum)"
    span_sql = "IF(minimum = maximum, 1D, maximum - minimum)"
    return columns.selectExpr("*", f"{start_sql} AS start", f"{span_sql} AS span")


def compute_histograms(
    values: DataFrame, group_cols: Sequence[str], weight_sql: str = "1"
) -> DataFrame:
    """Count `x` in twelve equal-width bins over each group's `start` and `span`. Heights are relative to the largest bin."""
    binned = values.withColumn(
        "bin", expr(f"IF(x IS NULL, -1, {bin_index_sql('x', 'start', 'span')})")
    )
    counts_sql = array(
        f"sum(IF(bin = {bin_index}, {weight_sql}, 0))" for bin_index in range(NUM_BARS)
    )
    return explode_bars(
        binned.groupBy(*group_cols, "start", "span").agg(
            expr(f"{counts_sql} AS counts")
        ),
        group_cols,
    )


def explode_bars(charts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode each chart's `counts` into one row per bar. `left_edge` is null unless `start` and `span` are set."""
    return charts.selectExpr(
        "*", "posexplode(counts) AS (place, value_count)"
    ).selectExpr(
        *group_cols,
        "place + 1 AS bin_no",
        f"start + span * place / {NUM_BARS} AS left_edge",
        "value_count",
        f"double({ratio_sql('value_count', 'array_max(counts)', 4)}) AS height",
    )


def compute_column_histograms(datasets: Datasets) -> DataFrame:
    """Compute a histogram for every numeric column that has non-null values."""
    ranges = with_bin_ranges(
        datasets.columns.filter("is_numeric AND minimum IS NOT NULL")
    )
    rows = datasets.attach(
        datasets.rows, collect_per_upload(ranges, "ranges", "start", "span")
    )
    values = rows.selectExpr("*", "inline(ranges)").withColumn(
        "x", expr(parse_number_sql(field_at_sql("column_no")))
    )
    return compute_histograms(values, COLUMN_KEYS)


def compute_quality_scores(
    profile: DataFrame,
    group_cols: Sequence[str],
    label_order_sql: str = "column_no",
    is_scaled_sql: str = "false",
) -> DataFrame:
    """Compute the quality score and grade of every non-empty table from its column profiles.

    Class balance is scored on the first target candidate, as ordered by `label_order_sql`.
    """
    numeric_count_exprs = [
        f"count_if(is_numeric AND {condition})"
        for condition in (f"NOT ({is_scaled_sql})", is_scaled_sql)
    ]
    score_exprs = {
        "completeness": quality.defect_rate_score(
            "sum(missing_count)", "sum(row_count)"
        ),
        "outlier_health": quality.defect_rate_score(
            "coalesce(sum(outlier_count), 0)", "max(row_count)"
        ),
        "feature_readiness": quality.readiness_score(
            "count_if(NOT is_numeric)", *numeric_count_exprs
        ),
        "balance": quality.balance_score(
            f"min_by(imbalance_ratio, IF({IS_TARGET_CANDIDATE}, {label_order_sql}, NULL))"
        ),
    }
    grouped = profile.filter("row_count > 0").groupBy(*group_cols)
    scores = grouped.agg(
        *(expr(f"{sql} AS {name}") for name, sql in score_exprs.items())
    )
    with_total = scores.withColumn("total", expr(quality.total(*score_exprs)))
    return with_total.withColumn("grade", expr(quality.grade("total")))


def score_uploads(datasets: Datasets) -> DataFrame:
    """Compute the quality score of every dataset before preprocessing."""
    return compute_quality_scores(profile_columns(datasets), UPLOAD_KEYS)
