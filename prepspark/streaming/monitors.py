"""Streaming data quality monitors: a running profile, daily quality metrics and category drift."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from prepspark.functions import formulas
from prepspark.functions.families import nullify_non_finite
from prepspark.functions.sql import (
    array,
    column,
    count_true,
    double,
    quoted,
    text,
    vector,
)
from prepspark.sources.outputs import DATASET, Output
from prepspark.sources.tables import create_empty_table, create_small_table
from prepspark.streaming.tables import AppendTables, MergeTable

_RUNNING_AGGREGATES = {
    "mean_value": formulas.mean("x"),
    "std_value": "stddev_samp(x)",
    "min_value": "min(x)",
    "max_value": "max(x)",
    "skewness": formulas.skewness("x"),
}
_DAILY_COUNTS = ("row_count", "duplicate_rows", "missing_cells", "outlier_cells")
_OCCURRENCE_COUNT = "_sightings"


def with_occurrence_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the input rows with `_OCCURRENCE_COUNT` set to -1, plus a running count row for each key in the batch.

    Requires update mode. `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle.
    """
    totals = stream.groupBy(*map(column, keys)).agg(count("*").alias(_OCCURRENCE_COUNT))
    return stream.withColumn(_OCCURRENCE_COUNT, lit(-1)).unionByName(
        totals, allowMissingColumns=True
    )


def get_first_seen_keys(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys in a `with_occurrence_counts` micro-batch that did not occur in any earlier batch."""
    prior_counts = batch_df.groupBy(*map(column, keys)).agg(
        F.sum(_OCCURRENCE_COUNT).alias(_OCCURRENCE_COUNT)
    )
    return prior_counts.filter(col(_OCCURRENCE_COUNT) == 0).drop(_OCCURRENCE_COUNT)


class RunningProfile:
    """Null counts, moments and ranges of numeric columns, published after every micro-batch.

    The streaming state is a few mergeable aggregates per column, so earlier rows are never reread.
    """

    def __init__(self, spark: SparkSession, columns: Sequence[str], job_dir: str):
        self.spark = spark
        self.columns = list(columns)
        self.job_dir = job_dir
        self.output = Output(spark, f"{job_dir}/profile")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        values_df = nullify_non_finite(stream).selectExpr(
            f"posexplode({vector(self.columns)}) AS (feature, x)"
        )
        stats_df = values_df.groupBy("feature").agg(
            expr("count(x) AS value_count"),
            expr("count(*) - count(x) AS missing_count"),
            *(
                expr(f"round({sql}, 4) AS {name}")
                for name, sql in _RUNNING_AGGREGATES.items()
            ),
        )
        profile_df = stats_df.selectExpr(
            f"{array(map(text, self.columns))}[feature] AS column_name",
            "* EXCEPT (feature)",
        )
        stream_writer = profile_df.writeStream.outputMode("complete").foreachBatch(
            self._publish
        )
        return stream_writer.option("checkpointLocation", f"{self.job_dir}/checkpoint")

    def table(self) -> DataFrame:
        if version := self.output.newest():
            return version.read_table(DATASET)
        names_df = create_small_table(
            self.spark, zip(self.columns), "column_name STRING"
        )
        null_stats = (f"double(NULL) AS {name}" for name in _RUNNING_AGGREGATES)
        return names_df.selectExpr(
            "*", "0L AS value_count", "0L AS missing_count", *null_stats
        )

    def _publish(self, profile_df: DataFrame, batch_id: int) -> None:
        with self.output.publish(batch_id + 1) as version:
            version.write_table(DATASET, profile_df)


class DailyQualityMonitor:
    """Counts of rows, duplicates, nulls and values outside fixed bounds, per calendar day of a timestamp column.

    There is no watermark, so late rows and late duplicates are always counted. Rows with the same `key`
    are treated as duplicates. Rows with a null timestamp are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        bounds: Mapping[str, tuple[float | None, float | None]],
        key: str,
        timestamp: str,
        job_dir: str,
    ):
        self.bounds = bounds
        self.key = key
        self.timestamp = timestamp
        self.job_dir = job_dir
        self.set_aside = AppendTables(spark, f"{job_dir}/set-aside")
        self._days = MergeTable(
            spark,
            f"{job_dir}/days",
            ["day"],
            _make_sum_combiner("day"),
            rewrite_every=1,
        )
        self._days.create(
            create_empty_table(
                spark,
                ", ".join(["day DATE", *(f"{name} BIGINT" for name in _DAILY_COUNTS)]),
            )
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Every row is counted as a duplicate, then one is subtracted per first-seen key."""
        missing_count = count_true(f"{quoted(name)} IS NULL" for name in self.bounds)
        outlier_count = count_true(
            f"{formulas.is_out_of_bounds(quoted(name), double(lower), double(upper))} IS TRUE"
            for name, (lower, upper) in self.bounds.items()
        )
        metrics_df = nullify_non_finite(stream).selectExpr(
            f"{quoted(self.key)} AS key",
            f"date({quoted(self.timestamp)}) AS day",
            "1L AS row_count",
            "1L AS duplicate_rows",
            f"bigint({missing_count}) AS missing_cells",
            f"bigint({outlier_count}) AS outlier_cells",
            f"IF({quoted(self.timestamp)} IS NULL, struct(*), NULL) AS undated",
        )
        stream_writer = (
            with_occurrence_counts(metrics_df, ["key", "day"])
            .writeStream.outputMode("update")
            .foreachBatch(self._update)
        )
        return stream_writer.option("checkpointLocation", f"{self.job_dir}/checkpoint")

    def table(self) -> DataFrame:
        return self._days.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            metrics_df = batch_df.filter(col(_OCCURRENCE_COUNT) < 0)
            first_seen_df = get_first_seen_keys(batch_df, ["key", "day"]).selectExpr(
                "day", "-1L AS duplicate_rows"
            )
            counts = metrics_df.select("day", *_DAILY_COUNTS).unionByName(
                first_seen_df, allowMissingColumns=True
            )
            self._days.merge(counts.filter("day IS NOT NULL"), batch_id)
            self.set_aside.append(
                batch_id, undated=metrics_df.filter("day IS NULL").select("undated.*")
            )
        finally:
            batch_df.unpersist()


class CategoryRefresh:
    """Category counts from the training data, incrementally updated from the stream.

    Rows with the same `key` are treated as duplicates and counted once, however late they arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        columns: Sequence[str],
        key: str,
        job_dir: str,
        rewrite_every: int = 10,
    ):
        self.columns = list(columns)
        self.key = key
        self.job_dir = job_dir
        keys = ["column_name", "category"]
        self._counts = MergeTable(
            spark, f"{job_dir}/counts", keys, _make_sum_combiner(*keys), rewrite_every
        )

    def create(self, training_df: DataFrame) -> None:
        self._counts.create(
            self._counts.combine(self._categories(training_df, fitted=1, new=0))
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        keys = [self.key, *self.columns]

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.merge(
                self._categories(get_first_seen_keys(batch_df, keys), fitted=0, new=1),
                batch_id,
            )

        occurrences_df = with_occurrence_counts(stream.select(*map(column, keys)), keys)
        stream_writer = occurrences_df.writeStream.outputMode("update").foreachBatch(
            merge_batch
        )
        return stream_writer.option("checkpointLocation", f"{self.job_dir}/checkpoint")

    def table(self) -> DataFrame:
        """Return each category's counts and current `share`. `unseen` flags those unknown to the fitted encoders."""
        counts = self._counts.read()
        totals = counts.groupBy("column_name").agg(
            expr("sum(fitted_count + new_count) AS total")
        )
        # Safe to broadcast: the totals have one row per monitored column.
        return counts.join(broadcast(totals), "column_name").selectExpr(
            *counts.columns,
            "fitted_count = 0 AS unseen",
            "(fitted_count + new_count) / total AS share",
        )

    def _categories(self, df: DataFrame, fitted: int, new: int) -> DataFrame:
        entries = array(
            f"struct({text(c)} AS column_name, string({quoted(c)}) AS category)"
            for c in self.columns
        )
        values_df = df.selectExpr(f"inline({entries})").filter("category IS NOT NULL")
        return values_df.selectExpr(
            "*", f"{fitted}L AS fitted_count", f"{new}L AS new_count"
        )


def _make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return sum_by_key
