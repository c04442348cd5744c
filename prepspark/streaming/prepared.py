"""Append or upsert streaming records into a table of prepared rows. The preparation is never refitted on the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number
from pyspark.sql.streaming import DataStreamWriter

from prepspark.functions.sql import column
from prepspark.plans.preparation import Preparation
from prepspark.sources import files
from prepspark.sources.tables import create_empty_table
from prepspark.streaming.tables import MergeTable


class PreparedAppend:
    """Apply a saved preparation to each incoming row and append it to a Parquet table, exactly once."""

    def __init__(self, spark: SparkSession, preparation_folder: str, job_dir: str):
        self.spark = spark
        self.preparation = Preparation.load(spark, preparation_folder)
        self.job_dir = job_dir

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = self.preparation.transform(stream).writeStream.format("parquet")
        return stream_writer.options(
            path=f"{self.job_dir}/table",
            checkpointLocation=f"{self.job_dir}/checkpoint",
        )

    def table(self) -> DataFrame:
        if not files.list_names(self.spark, f"{self.job_dir}/checkpoint/commits"):
            return self.preparation.transform(
                create_empty_table(self.spark, self.preparation.input_schema)
            )
        return self.spark.read.parquet(f"{self.job_dir}/table")


class PreparedUpsert:
    """Apply a saved preparation to each incoming record and upsert it by key.

    The record with the highest values in the `sequence_by` columns is kept, regardless of arrival order. Rows of
    the initial table have nulls in those columns, so any streamed record supersedes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        preparation_folder: str,
        job_dir: str,
        keys: Sequence[str],
        sequence_by: Sequence[str],
        rewrite_every: int = 10,
    ):
        self.preparation = Preparation.load(spark, preparation_folder)
        self.job_dir = job_dir
        self._newest_first = Window.partitionBy(*map(column, keys)).orderBy(
            *(column(c).desc() for c in sequence_by)
        )
        self._table = MergeTable(
            spark, f"{job_dir}/table", keys, self._newest, rewrite_every
        )

    def create(self, initial_df: DataFrame) -> None:
        """Prepare and write the initial rows, which must have the same columns as the stream."""
        self._table.create(self.preparation.transform(initial_df))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = self.preparation.transform(stream).writeStream.foreachBatch(
            self._table.merge
        )
        return stream_writer.option("checkpointLocation", f"{self.job_dir}/checkpoint")

    def table(self) -> DataFrame:
        return self._table.read()

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_age", row_number().over(self._newest_first))
            .filter("_age = 1")
            .drop("_age")
        )
