"""Seeded sampling to exact class sizes, and shuffling.

Random values are hashes of a unique row key, so a seed selects the same rows regardless of input partitioning
or order. No class is ever sorted or numbered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftleft,
    shiftright,
)

from prepspark.functions.draws import DEFAULT_SEED, random_bits, random_index
from prepspark.functions.sql import column, numbers, quoted
from prepspark.operators import ordering
from prepspark.operators.classes import SIZE_COL, ClassBalance
from prepspark.operators.ordering import (
    RANDOM_KEY,
    POSITION,
    SLICE_COL,
    RANGE_ROWS,
    RANGE_START,
)
from prepspark.operators.skew import COPY_NO, repeat_rows
from prepspark.sources.scratch import materialize

ROW_KEY = "_row_key"
IS_SAMPLED = "_kept"
REPEAT_COUNT = "_times"

_KEY_RANGE_BITS = 20


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a unique surrogate `ROW_KEY` that depends only on the table's content, for tables without a key.

    Duplicates are aggregated first, so even a row repeated a billion times is shuffled only once per task.
    """
    columns = [column(name) for name in df.columns]
    distinct_df = df.groupBy(*columns).agg(count("*").alias(REPEAT_COUNT))
    low_bits = 63 - _KEY_RANGE_BITS
    hashed_df = distinct_df.withColumn(
        RANDOM_KEY, random_bits(0, "row key", *df.columns)
    )
    ranged_df = hashed_df.withColumn(SLICE_COL, shiftright(RANDOM_KEY, low_bits))
    running_count = F.sum(REPEAT_COUNT).over(
        Window.partitionBy(SLICE_COL).orderBy(RANDOM_KEY, *columns)
    )
    numbered_df = ranged_df.withColumn(
        ROW_KEY, shiftleft(SLICE_COL, low_bits) + running_count - col(REPEAT_COUNT)
    )
    repeated_df = repeat_rows(numbered_df, REPEAT_COUNT, [ROW_KEY])
    return materialize(
        repeated_df.select(*columns, (col(ROW_KEY) + col(COPY_NO)).alias(ROW_KEY)),
        "keyed-rows",
    )


def sample_with_replacement(
    df: DataFrame, group_cols: Sequence[str], key: str, quotas: DataFrame, seed: int
) -> DataFrame:
    """Sample uniformly with replacement within each group and count how often each row is drawn.

    `quotas` has one row per group, with the group size in `SIZE_COL` and the sample size in `_draws`.
    Returns the group columns, key and `REPEAT_COUNT` of the sampled rows.
    """
    group_keys = [column(name) for name in group_cols]
    ranged_df = ordering.assign_random_ranges(
        df.select(*group_keys, column(key)), key, seed, "numbering"
    )
    numbered_df = ordering.with_positions_from_offsets(
        ranged_df,
        ordering.compute_range_offsets(ranged_df, group_cols),
        group_cols,
        [RANDOM_KEY, key],
    )
    position = random_index(
        col(SIZE_COL), seed, "replacement", *group_cols, COPY_NO
    ).alias(POSITION)
    draw_counts = (
        repeat_rows(quotas, "_draws", group_cols)
        .groupBy(*group_keys, position)
        .agg(count("*").alias(REPEAT_COUNT))
    )
    # Force a sort-merge join: `draw_counts` is exploded from a tiny table, so the planner would wrongly broadcast it.
    return numbered_df.join(draw_counts.hint("merge"), [*group_cols, POSITION]).select(
        *group_keys, column(key), REPEAT_COUNT
    )


def oversample(
    df: DataFrame, balance: ClassBalance, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly oversample the minority class to the size of the majority class."""
    if balance.smallest == balance.largest:
        return df
    is_minority = balance.is_class(balance.minority)
    minority_df = df.filter(is_minority)
    quotas = balance.sizes.filter(is_minority).withColumn(
        "_draws", balance.largest - col(SIZE_COL)
    )
    sampled_keys = sample_with_replacement(
        minority_df, [balance.target], key, quotas, seed
    ).select(column(key), REPEAT_COUNT)
    return df.unionByName(
        repeat_rows(minority_df.join(sampled_keys, key), REPEAT_COUNT, [key]).drop(
            COPY_NO
        )
    )


def mark_sample(
    df: DataFrame,
    balance: ClassBalance,
    should_undersample: Column,
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `IS_SAMPLED`: true for a uniform sample of each class matching `should_undersample`, and for all other rows.

    Each sample is the size of the minority class and takes the rows with the lowest random keys. Per-range counts
    locate the cutoff, so only that range's keys are shuffled; the full table is just compared with one cutoff per class.
    """
    target = column(balance.target)
    cutoff_position = balance.smallest - 1
    ranged_df = ordering.assign_random_ranges(df, key, seed, "sample")
    keys_df = ranged_df.filter(should_undersample & target.isNotNull()).select(
        target, column(key), RANDOM_KEY, SLICE_COL
    )
    offsets = ordering.compute_range_offsets(keys_df, [balance.target])
    cutoff_offsets = offsets.filter(
        f"{cutoff_position}L BETWEEN {RANGE_START} AND {RANGE_START} + {RANGE_ROWS} - 1"
    )
    cutoff_ranges = cutoff_offsets.select(
        target, col(SLICE_COL).alias("_wanted_slice"), RANGE_START
    )
    rank_in_range = row_number().over(
        Window.partitionBy(target).orderBy(RANDOM_KEY, column(key))
    )
    numbered_df = (
        balance.attach(keys_df, cutoff_ranges)
        .filter(f"{SLICE_COL} = _wanted_slice")
        .withColumn(POSITION, rank_in_range - 1)
    )
    sort_key = f"struct({RANDOM_KEY} AS draw, {quoted(key)} AS key)"
    cutoffs = numbered_df.filter(
        f"{RANGE_START} + {POSITION} = {cutoff_position}L"
    ).select(target, expr(f"{sort_key} AS _cutoff"))
    joined_df = balance.attach(ranged_df, materialize(cutoffs, "cutoffs"), "left")
    return joined_df.selectExpr(
        *map(quoted, df.columns),
        f"_cutoff IS NULL OR {sort_key} <= _cutoff AS {IS_SAMPLED}",
    )


def mark_undersample(
    df: DataFrame, balance: ClassBalance, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set `IS_SAMPLED` to undersample the majority class to the minority size. Other and unlabelled rows are all kept."""
    return mark_sample(df, balance, balance.is_class(balance.majority), key, seed)


def mark_balanced_sample(
    df: DataFrame, balance: ClassBalance, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set `IS_SAMPLED` to undersample every class to the minority size. Unlabelled rows are never sampled."""
    marked_df = mark_sample(df, balance, lit(True), key, seed)
    return marked_df.withColumn(
        IS_SAMPLED, col(IS_SAMPLED) & column(balance.target).isNotNull()
    )


def filter_sampled_rows(marked_df: DataFrame) -> DataFrame:
    return marked_df.filter(IS_SAMPLED).drop(IS_SAMPLED)


def shuffle(
    df: DataFrame, key: str, row_number_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Put the rows into a uniformly random order and number them from 1, in a single shuffle."""
    ranged_df = ordering.assign_random_ranges(df, key, seed, "shuffle")
    range_sizes = dict(ranged_df.groupBy(SLICE_COL).count().collect())
    range_ids = range(ordering.random_range_count(df.sparkSession))
    offsets_sql = numbers(
        accumulate((range_sizes.get(range_id, 0) for range_id in range_ids), initial=0),
        "BIGINT",
    )
    # Range partitioning satisfies the window's required distribution, so the output stays sorted across partitions.
    rank_in_range = row_number().over(
        Window.partitionBy(SLICE_COL).orderBy(RANDOM_KEY, column(key))
    )
    numbered_df = ranged_df.repartitionByRange(SLICE_COL).withColumn(
        row_number_col, expr(f"{offsets_sql}[{SLICE_COL}]") + rank_in_range
    )
    return numbered_df.drop(RANDOM_KEY, SLICE_COL)
