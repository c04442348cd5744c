"""Row positions and running totals within groups that are too large for a single window partition.

Each group is range-partitioned by its sort order. Per-range totals determine each range's offset, so a window
over the rows never spans more than one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, spark_partition_id

from prepspark.functions.draws import random_bits
from prepspark.functions.sql import column
from prepspark.operators.skew import KeySalting
from prepspark.session import parallelism
from prepspark.sources.scratch import materialize

# Helper columns: range id, range start offset, range row count, group row count, 0-based position
# within the group, and random sort key.
SLICE_COL = "_slice"
RANGE_START = "_slice_start"
RANGE_ROWS = "_slice_rows"
GROUP_ROWS = "_group_rows"
POSITION = "_position"
RANDOM_KEY = "_draw"
_RANGES_PER_TASK = 8


def assign_sorted_ranges(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Partition rows into ranges of similar size and materialize them, as Spark resamples the boundaries on each run."""
    partitioned_df = df.repartitionByRange(*map(column, order_cols))
    return materialize(
        partitioned_df.withColumn(SLICE_COL, spark_partition_id()), "slices"
    )


def random_range_count(spark: SparkSession) -> int:
    return 1 << (parallelism(spark) * _RANGES_PER_TASK - 1).bit_length()


def assign_random_ranges(df: DataFrame, key: str, seed: int, purpose: str) -> DataFrame:
    """Derive a `RANDOM_KEY` from each row's unique key and bucket the random keys into equal-width ranges."""
    range_bits = random_range_count(df.sparkSession).bit_length() - 1
    keyed_df = df.withColumn(RANDOM_KEY, random_bits(seed, purpose, key))
    return keyed_df.withColumn(
        SLICE_COL, shiftright(RANDOM_KEY, 63 - range_bits).cast("int")
    )


def compute_range_offsets(
    ranged_df: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute `RANGE_START`, `RANGE_ROWS` and `GROUP_ROWS` for each group and range."""
    keys = [column(name) for name in group_cols]
    group_window = Window.partitionBy(*keys)
    totals_df = ranged_df.groupBy(*keys, SLICE_COL).agg(
        expr(f"sum({weight}) AS {RANGE_ROWS}")
    )
    return totals_df.withColumns(
        {
            RANGE_START: F.sum(RANGE_ROWS).over(group_window.orderBy(SLICE_COL))
            - col(RANGE_ROWS),
            GROUP_ROWS: F.sum(RANGE_ROWS).over(group_window),
        }
    )


def with_positions_from_offsets(
    ranged_df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Add `POSITION` and `GROUP_ROWS`, keeping only rows whose range appears in `offsets_df`."""
    joined_df = ranged_df.join(offsets_df, [*group_cols, SLICE_COL])
    numbered_df = _with_exclusive_prefix_sum(
        joined_df, [*group_cols, SLICE_COL], order_cols, weight
    )
    return numbered_df.withColumn(POSITION, col(POSITION) + col(RANGE_START)).drop(
        SLICE_COL, RANGE_START, RANGE_ROWS
    )


def with_sorted_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    salting: KeySalting,
) -> DataFrame:
    """Add each row's 0-based `POSITION` within its group. Only groups with hot keys need range partitioning."""
    regular_df, hot_df = salting.split(df)
    numbered_df = _with_exclusive_prefix_sum(regular_df, group_cols, order_cols, "1")
    if hot_df is None:
        return numbered_df
    ranged_df = assign_sorted_ranges(hot_df, [*group_cols, *order_cols])
    numbered_hot_df = with_positions_from_offsets(
        ranged_df, compute_range_offsets(ranged_df, group_cols), group_cols, order_cols
    )
    return numbered_df.unionByName(numbered_hot_df.drop(GROUP_ROWS))


def _with_exclusive_prefix_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: str
) -> DataFrame:
    window = Window.partitionBy(*map(column, group_cols)).orderBy(
        *map(column, order_cols)
    )
    running_total = F.sum(expr(weight)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(POSITION, running_total - expr(weight))
