"""Handle missing values and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from prepspark.functions.families import nullify_non_finite
from prepspark.functions.sql import count_true, vector
from prepspark.operators.charts import OUTLIER_CHART_COLUMNS
from prepspark.operators.imputation import fit_imputation, impute
from prepspark.operators.outliers import (
    detect_outliers,
    dropped_by,
    fit_outliers,
    treat_outliers,
)
from prepspark.operators.statistics import TableStats
from prepspark.queries.columns import GAUGES, MEASURES
from prepspark.session import run_concurrently
from prepspark.sources.outputs import publish_dataset
from prepspark.sources.tables import read_raw_table, read_table, create_small_table


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each gauge column with its mean, and count the imputed values per row."""
    inspections = read_table(spark, data_dir, "inspections")
    stage = fit_imputation(TableStats(inspections), dict.fromkeys(GAUGES, "mean"))
    with_counts = inspections.withColumn(
        "filled_count", expr(count_true(step.touches() for step in stage.steps))
    )
    return stage.apply(with_counts).selectExpr(
        "inspection_id", f"{vector(GAUGES)} AS features", "filled_count"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each measurement column with its exact median, which is robust to faulty readings."""
    readings = read_raw_table(spark, data_dir, "air_readings").select(
        "reading_id", *MEASURES
    )
    return impute(readings, dict.fromkeys(MEASURES, "median"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric, text, boolean and date columns with their mode, preserving data types."""
    columns = [
        "travel_class",
        "age",
        "ticket",
        "cabin",
        "port",
        "hometown",
        "insured",
        "booked_on",
    ]
    passengers = read_raw_table(spark, data_dir, "passengers").select(
        "passenger_id", *columns
    )
    return impute(passengers, dict.fromkeys(columns, "mode"))


def impute_ordered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mixed strategies in order, so later fill values exclude dropped rows. `dew_point` is not in the table."""
    strategies = {
        "temp_max": "mean",
        "pressure": "drop_rows",
        "temp_avg": "mean",
        "ozone": "drop_column",
        "wind_dir": "drop_rows",
        "pm25": "median",
        "sensor_model": "mode",
        "humidity": "constant",
        "dew_point": "mean",
    }
    imputed = impute(read_raw_table(spark, data_dir, "air_readings"), strategies)
    return imputed.select(
        "reading_id", *(name for name in strategies if name in imputed.columns)
    )


def impute_drop_and_recount(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write `passenger_batches` without sparse columns or rows missing required values, and count remaining nulls."""
    strategies = dict.fromkeys(["cabin", "remarks"], "drop_column")
    strategies |= dict.fromkeys(["survived", "fare", "port"], "drop_rows")
    before = TableStats(read_table(spark, data_dir, "passenger_batches"))
    after = TableStats(
        publish_dataset(fit_imputation(before, strategies).apply(before.df), job_dir)
    )
    missing_before, missing_after = run_concurrently(
        spark, lambda: before.missing_counts(after.df.columns), after.missing_counts
    )
    rows = [
        (name, missing_before[name], count, before.row_count(), after.row_count())
        for name, count in missing_after.items()
        if count
    ]
    schema = "column_name STRING, missing_before BIGINT, missing_after BIGINT, rows_before BIGINT, rows_after BIGINT"
    return create_small_table(spark, rows, schema)


def outlier_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quartiles, bounds and outlier counts per measurement. Flag the first eight with outliers for the chart."""
    outlier_stats = detect_outliers(
        TableStats(read_table(spark, data_dir, "air_readings")), MEASURES
    )
    chart_columns = [
        name for name, counts in outlier_stats.items() if counts.iqr_outliers
    ][:OUTLIER_CHART_COLUMNS]
    rows = [
        {"column_name": name, **counts.record(), "in_chart": name in chart_columns}
        for name, counts in outlier_stats.items()
    ]
    schema = """column_name STRING, q1 DOUBLE, q3 DOUBLE, iqr DOUBLE, lower_bound DOUBLE, upper_bound DOUBLE,
        iqr_outliers BIGINT, outlier_pct DOUBLE, z_outliers BIGINT, in_chart BOOLEAN"""
    return create_small_table(spark, rows, schema)


def outlier_winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each measurement column to its outlier bounds, preserving all rows and missing values."""
    readings = read_raw_table(spark, data_dir, "air_readings").select(
        "reading_id", *MEASURES
    )
    return treat_outliers(readings, dict.fromkeys(MEASURES, "winsorize"))


def outlier_drop_rows(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write the inspections with gauges m01 to m27 all within bounds, and report which column caused each drop."""
    # NaN and infinity already fail the bounds check, so filter the raw table to allow predicate pushdown.
    inspections = read_raw_table(spark, data_dir, "inspections")
    columns = [name for name in GAUGES if name <= "m27"]
    stage = fit_outliers(
        TableStats(nullify_non_finite(inspections)), dict.fromkeys(columns, "drop_rows")
    )
    flagged = inspections.withColumn("dropped_by", expr(dropped_by(stage)))
    drop_counts = dict(flagged.groupBy("dropped_by").count().collect())
    report = [
        {**step.record(), "rows_dropped": drop_counts.get(step.column, 0)}
        for step in stage.steps
    ]
    publish_dataset(stage.apply(inspections), job_dir, actions=report)
    return flagged.selectExpr(
        "inspection_id", "dropped_by IS NULL AS kept", "dropped_by"
    )


def outlier_ordered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply mixed outlier strategies in order, so each log transform's shift is fitted on the remaining rows."""
    strategies = {
        "fare": "log_transform",
        "age": "drop_rows",
        "siblings": "winsorize",
        "parents": "log_transform",
        "travel_class": "keep",
    }
    passengers = read_raw_table(spark, data_dir, "passengers").select(
        "passenger_id", *strategies
    )
    return treat_outliers(passengers, strategies)
