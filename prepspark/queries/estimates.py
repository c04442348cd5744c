"""Approximate statistics with known error bounds, for tables where exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepspark.functions import formulas
from prepspark.functions.sql import double
from prepspark.operators.profile import cardinality
from prepspark.operators.sketches import estimate_distinct, estimate_top_values
from prepspark.operators.statistics import Distribution, TableStats
from prepspark.queries.columns import MEASURES
from prepspark.sources.tables import read_table, create_small_table


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier bounds per measurement column, with exact counts of out-of-bounds values."""

    def build_row(name: str, dist: Distribution) -> tuple:
        estimates = (
            (*dist.quartiles, *dist.quartiles.bounds) if dist.quartiles else [None] * 5
        )
        return name, dist.moments.count, *estimates, dist.out_of_bounds

    distributions = TableStats(
        read_table(spark, data_dir, "air_readings"), exact=False
    ).distributions(MEASURES)
    schema = """column_name STRING, value_count BIGINT, q1 DOUBLE, median_value DOUBLE, q3 DOUBLE,
        lower_bound DOUBLE, upper_bound DOUBLE, outlier_count BIGINT"""
    return create_small_table(
        spark, (build_row(name, dist) for name, dist in distributions.items()), schema
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count and exact cardinality class of each `passengers` column."""
    passengers = read_table(spark, data_dir, "passengers")
    rows = [
        (
            name,
            estimate.value_count,
            estimate.distinct_count,
            cardinality(estimate.distinct_count),
        )
        for name, estimate in estimate_distinct(passengers, passengers.columns).items()
    ]
    schema = "column_name STRING, value_count BIGINT, distinct_estimate BIGINT, cardinality STRING"
    return create_small_table(spark, rows, schema)


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five most frequent tickets, cabins and hometowns."""
    estimates = estimate_top_values(
        read_table(spark, data_dir, "passengers"), ["ticket", "cabin", "hometown"]
    )
    rows = [
        (name, rank, category, count, estimate.value_count)
        for name, estimate in estimates.items()
        for rank, (category, count) in enumerate(estimate.top_values, 1)
    ]
    schema = "column_name STRING, place INT, category STRING, count_estimate BIGINT, value_count BIGINT"
    return create_small_table(spark, rows, schema)


def approx_robust_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, clip and robust-scale `pm25` using a single estimate of its quartiles."""
    readings = read_table(spark, data_dir, "air_readings")
    quartiles = TableStats(readings, exact=False).quartiles(["pm25"])["pm25"]
    q1, median, q3 = map(double, quartiles or [None] * 3)
    clipped = formulas.clip(f"coalesce(pm25, {median})", *formulas.fences(q1, q3))
    scaled = formulas.rescale(clipped, median, f"({q3} - {q1})")
    quartile_exprs = f"{q1} AS q1", f"{median} AS median_value", f"{q3} AS q3"
    return readings.selectExpr(
        "reading_id", "pm25", *quartile_exprs, f"{scaled} AS scaled"
    )
