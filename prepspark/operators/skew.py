"""Data skew mitigation: distribute the rows of hot keys across multiple tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from prepspark.functions.sql import column, quoted
from prepspark.session import parallelism
from prepspark.settings import HOT_KEY_ROWS, TRACKED_HOT_KEYS
from prepspark.sources.scratch import materialize

COPY_NO = "_copy_no"
FIRST_COPY = "_first_copy"
SALT = "_lane"
_COPIES_PER_CHUNK = 2**16
_MAX_INLINED_KEYS = 16


@dataclass(frozen=True)
class KeySalting:
    """A salting plan for skewed keys. `lanes` holds the number of salt buckets for each tracked hot key.

    The cap on tracked keys keeps `lanes` small enough to broadcast. It is at least the number of shuffle tasks, so an
    untracked key has fewer rows than an average task, which a join can stream. If the cap is reached, `all_hot` is a
    materialized table of every hot key, so that none ends up in a single aggregation buffer or window partition.
    A few hot values of a single integer key are also stored in `named` with their bucket counts, to avoid a join.
    """

    keys: tuple[str, ...]
    lanes: DataFrame | None
    all_hot: DataFrame | None = None
    named: tuple[tuple[int, int], ...] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], hot_threshold: int | None = None
    ) -> KeySalting:
        counts = df.groupBy(*map(column, keys)).agg(count("*").alias("_rows"))
        return cls.from_counts(counts, keys, "_rows", hot_threshold)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        keys: Sequence[str],
        count_col: str,
        hot_threshold: int | None = None,
    ) -> KeySalting:
        """Build a salting plan for keys whose `count_col` exceeds `hot_threshold`. `counts` has one row per key."""
        spark = counts.sparkSession
        num_tasks = parallelism(spark)
        hot_threshold = hot_threshold or HOT_KEY_ROWS.of(spark)
        max_tracked_keys = max(num_tasks, TRACKED_HOT_KEYS.of(spark))
        aliased_keys = [
            column(key).alias(f"_hot{index}") for index, key in enumerate(keys)
        ]
        hot_counts = counts.filter(col(count_col) > hot_threshold)
        sorted_counts = hot_counts.select(*aliased_keys, count_col).orderBy(
            desc(count_col)
        )
        hot_keys = sorted_counts.limit(max_tracked_keys).toArrow()
        if not hot_keys.num_rows:
            return cls(tuple(keys), None)
        rows_per_salt = max(
            hot_threshold // 2, sum(hot_keys[count_col].to_pylist()) // num_tasks, 1
        )
        salt_counts = spark.createDataFrame(hot_keys, sorted_counts.schema).withColumn(
            "_lanes", ceil(col(count_col) / rows_per_salt)
        )
        all_hot = (
            materialize(hot_counts.select(*map(column, keys)), "hot-keys")
            if hot_keys.num_rows == max_tracked_keys
            else None
        )
        inlined_keys, values = (), hot_keys["_hot0"]
        if (
            len(keys) == 1
            and len(values) <= _MAX_INLINED_KEYS
            and pa.types.is_integer(values.type)
            and not values.null_count
        ):
            inlined_keys = tuple(
                zip(
                    values.to_pylist(),
                    (
                        math.ceil(row_count / rows_per_salt)
                        for row_count in hot_keys[count_col].to_pylist()
                    ),
                )
            )
        return cls(tuple(keys), salt_counts.drop(count_col), all_hot, inlined_keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into regular-key rows and hot-key rows. The latter is None if there are no hot keys."""
        if self.lanes is None:
            return df, None
        if self.all_hot is not None:
            regular_df, hot_df = (
                self.join(df, self.all_hot, self.keys, how)
                for how in ("left_anti", "left_semi")
            )
            return regular_df, hot_df
        if self.named:
            key = column(self.keys[0])
            is_inlined_key = key.isin([value for value, _ in self.named])
            return df.filter(key.isNull() | ~is_inlined_key), df.filter(is_inlined_key)
        marked_df = self._with_lanes(df)
        is_hot = col("_lanes").isNotNull()
        return marked_df.filter(~is_hot).drop("_lanes"), marked_df.filter(is_hot).drop(
            "_lanes"
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        salt: str | None = None,
    ) -> DataFrame:
        """Run a salted join, replicating a hot key's lookup rows to each salt bucket. `on` must include the keys.

        A row's bucket is derived from the `salt` column if given, otherwise from its partition ID, which also
        spreads exact duplicates. Neither depends on row order, so a retried task assigns the same buckets.
        """
        if self.lanes is None:
            return df.join(lookup_df, list(on), how)
        left, right = self.in_lanes(df, lookup_df, salt)
        return left.join(right, [*on, SALT], how).drop(SALT)

    def in_lanes(
        self, df: DataFrame, lookup_df: DataFrame, salt: str | None
    ) -> tuple[DataFrame, DataFrame]:
        """Add `SALT` to both DataFrames, replicating each lookup row once per salt bucket of its key."""
        if self.lanes is None:
            return df.withColumn(SALT, lit(0)), lookup_df.withColumn(SALT, lit(0))
        num_salts = coalesce("_lanes", lit(1))
        salt_source = F.hash(salt) if salt else spark_partition_id()
        left = self._with_lanes(df).withColumn(SALT, pmod(salt_source, num_salts))
        right = self._with_lanes(lookup_df).withColumn(
            SALT, explode(sequence(lit(0), num_salts - 1))
        )
        return left.drop("_lanes"), right.drop("_lanes")

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if self.named:
            cases = " ".join(
                f"WHEN {value}L THEN {num_salts}L" for value, num_salts in self.named
            )
            return df.withColumn(
                "_lanes", expr(f"CASE {quoted(self.keys[0])} {cases} END")
            )
        hot_key_cols = [f"_hot{index}" for index in range(len(self.keys))]
        join_conditions = [
            column(key).eqNullSafe(col(name))
            for key, name in zip(self.keys, hot_key_cols)
        ]
        return df.join(broadcast(self.lanes), join_conditions, "left").drop(
            *hot_key_cols
        )


def repeat_rows(df: DataFrame, count_col: str, key_cols: Sequence[str]) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, numbering the copies from 0 in `COPY_NO`.

    Copies are split into chunks and repartitioned before being exploded, so one row can expand to billions.
    """
    return explode_copy_chunks(
        repartition_copy_chunks(split_into_copy_chunks(df, count_col), key_cols),
        count_col,
    )


def split_into_copy_chunks(df: DataFrame, count_col: str) -> DataFrame:
    """Emit one row per chunk of copies, with the chunk's start offset in `FIRST_COPY`."""
    chunk_starts_sql = (
        f"explode(sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK}L)) AS {FIRST_COPY}"
    )
    return df.filter(f"{count_col} > 0").selectExpr("*", chunk_starts_sql)


def repartition_copy_chunks(chunks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Hash-partition chunks across all tasks. Co-partitioned tables can be joined by chunk without another shuffle."""
    return chunks.repartition(
        parallelism(chunks.sparkSession), *map(column, key_cols), FIRST_COPY
    )


def explode_copy_chunks(chunks: DataFrame, count_col: str) -> DataFrame:
    chunk_end_sql = f"least({FIRST_COPY} + {_COPIES_PER_CHUNK}, {count_col}) - 1"
    return chunks.selectExpr(
        "*", f"explode(sequence({FIRST_COPY}, {chunk_end_sql})) AS {COPY_NO}"
    ).drop(FIRST_COPY, count_col)
