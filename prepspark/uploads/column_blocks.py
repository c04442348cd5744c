"""Executor-side profiling of small uploads: compute statistics for many short columns with one sort of their cells."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from prepspark.functions.csv_text import ARROW_NUMBER, MISSING_TOKENS
from prepspark.functions.formulas import TOLERANCE, IQR_MULTIPLIER
from prepspark.operators.charts import NUM_BARS
from prepspark.operators.quantiles import QUARTILE_PROBABILITIES

# Pickle this module by value with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMN_STATS_SCHEMA = """upload_id BIGINT, column_no INT, row_count BIGINT, missing_count BIGINT, is_numeric BOOLEAN,
    distinct_count BIGINT, most BIGINT, fewest BIGINT, top_counts ARRAY<BIGINT>, bar_texts ARRAY<STRING>,
    top_number DOUBLE, mean_value DOUBLE, std_value DOUBLE, deviation DOUBLE, skewness DOUBLE, minimum DOUBLE,
    maximum DOUBLE, q1 DOUBLE, median DOUBLE, q3 DOUBLE, outlier_count BIGINT, is_indicator BOOLEAN,
    bin_counts ARRAY<BIGINT>"""


def measure_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `COLUMN_STATS_SCHEMA` batches for rows sorted by `upload_id` and `first_no` (the block's first column)."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_block_start := _find_block_starts(batch)[-1]:
            yield _compute_column_stats(
                pa.Table.from_batches([*buffered, batch.slice(0, last_block_start)])
            )
            buffered = []
        buffered.append(batch.slice(last_block_start))
    if buffered:
        yield _compute_column_stats(pa.Table.from_batches(buffered))


def _find_block_starts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    key_changes = np.diff(rows["upload_id"].to_numpy()) | np.diff(
        rows["first_no"].to_numpy()
    )
    return np.append(0, np.flatnonzero(key_changes) + 1)


def _compute_column_stats(rows: pa.Table) -> pa.RecordBatch:
    block_starts = _find_block_starts(rows)
    row_lengths = pc.list_value_length(rows["fields"]).to_numpy()
    columns_per_block = np.maximum.reduceat(row_lengths, block_starts)
    rows_per_block = np.diff(block_starts, append=len(rows))
    block_keys = rows.select(["upload_id", "first_no"]).take(
        block_starts.repeat(columns_per_block)
    )
    column_idx = _starts(columns_per_block).repeat(rows_per_block).repeat(
        row_lengths
    ) + _places(row_lengths)
    row_count = np.bincount(column_idx)
    num_columns = len(block_keys)

    cells = (
        pc.list_flatten(rows["fields"])
        .cast(pa.large_string())
        .combine_chunks()
        .fill_null("")
        .dictionary_encode()
    )
    dictionary = cells.dictionary
    dict_idx = cells.indices.to_numpy()
    is_present = ~np.asarray(
        pc.is_in(dictionary, pa.array(MISSING_TOKENS, dictionary.type))
    )[dict_idx]
    column_idx = column_idx[is_present]
    dict_idx = dict_idx[is_present]
    numbers = _parse_numbers(dictionary)
    non_null_count = np.bincount(column_idx, minlength=num_columns)
    is_numeric = np.bincount(column_idx, np.isnan(numbers)[dict_idx], num_columns) == 0

    sorted_numbers, number_ranks = np.unique(numbers, return_inverse=True)
    text_order = pc.sort_indices(dictionary).to_numpy()
    ranks = np.where(
        is_numeric[column_idx], number_ranks[dict_idx], np.argsort(text_order)[dict_idx]
    )
    packed_keys, counts = np.unique(
        column_idx * len(dictionary) + ranks, return_counts=True
    )
    column_idx, ranks = np.divmod(packed_keys, len(dictionary))
    distinct_count = np.bincount(column_idx, minlength=num_columns)
    count_order = np.lexsort((-counts, column_idx))
    column_offsets = _starts(distinct_count)
    top_idx = count_order[
        (_places(distinct_count) < NUM_BARS) & ~is_numeric[column_idx]
    ]
    bar_offsets = np.append(
        0, np.cumsum(distinct_count[~is_numeric].clip(max=NUM_BARS))
    ).astype(np.int32)

    has_values = non_null_count > 0
    has_numbers = (non_null_count > 0) & is_numeric
    is_number = is_numeric[column_idx]
    frequency_stats = {
        "most": counts[count_order[column_offsets[has_values]]],
        "fewest": counts[
            count_order[(column_offsets + distinct_count - 1)[has_values]]
        ],
    }
    text_stats = {
        "top_counts": pa.ListArray.from_arrays(bar_offsets, counts[top_idx]),
        "bar_texts": pa.ListArray.from_arrays(
            bar_offsets, dictionary.take(text_order[ranks[top_idx]]).cast(pa.string())
        ),
    }
    numeric_stats = {
        "top_number": sorted_numbers[ranks[count_order[column_offsets[has_numbers]]]],
        **_compute_distribution_stats(
            sorted_numbers[ranks[is_number]].repeat(counts[is_number]),
            non_null_count[has_numbers],
        ),
    }
    stats = {
        "upload_id": block_keys["upload_id"].to_numpy().astype(np.int64),
        "column_no": (
            block_keys["first_no"].to_numpy() + _places(columns_per_block)
        ).astype(np.int32),
        "row_count": row_count,
        "missing_count": row_count - non_null_count,
        "is_numeric": is_numeric,
        "distinct_count": distinct_count,
    }
    for column_mask, subset_stats in (
        (has_values, frequency_stats),
        (~is_numeric, text_stats),
        (has_numbers, numeric_stats),
    ):
        indices = pa.array(np.cumsum(column_mask) - 1, mask=~column_mask)
        stats |= {
            name: pc.take(values, indices) for name, values in subset_stats.items()
        }
    return pa.record_batch(stats)


def _parse_numbers(strings: pa.Array) -> np.ndarray:
    """Parse strings as floats, with NaN for anything that isn't a finite number. Adding zero turns -0.0 into 0.0."""
    numeric_strings = pc.if_else(
        pc.match_substring_regex(strings, ARROW_NUMBER), strings, None
    )
    values = (
        pc.ascii_trim(numeric_strings, " +")
        .cast(pa.float64())
        .to_numpy(zero_copy_only=False)
    )
    return np.where(np.isfinite(values), values + 0.0, np.nan)


def _compute_distribution_stats(
    x: np.ndarray, n: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compute statistics, as defined in `formulas`, for consecutive groups of ascending values `x` with sizes `n`."""
    group_idx = np.arange(len(n)).repeat(n)
    offsets = _starts(n)
    minimum, maximum = x[offsets], x[offsets + n - 1]

    def sum_by_group(terms: np.ndarray) -> np.ndarray:
        return np.bincount(group_idx, terms, len(n))

    def compute_quantile(probability: float) -> np.ndarray:
        below, above = (
            x[offsets + round_fn((n - 1) * probability).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        weight = (n - 1) * probability % 1
        return np.where(below == above, below, (1 - weight) * below + weight * above)

    with np.errstate(all="ignore"):
        high_part = np.where(np.abs(x) < 1e38, x.astype(np.float32), x)
        mean = (sum_by_group(high_part) / n + sum_by_group(x - high_part) / n).clip(
            minimum, maximum
        )
        residuals = x - mean[group_idx]
        residuals -= (sum_by_group(residuals) / n)[group_idx]
        sum_squares = sum_by_group(residuals * residuals)
        sum_cubes = sum_by_group(residuals * residuals * residuals)
        skewness = (
            np.sqrt(n)
            * sum_cubes
            / np.sqrt(sum_squares**3)
            * np.sqrt(n * (n - 1.0))
            / (n - 2)
        )
        quartiles = {
            name: compute_quantile(probability)
            for name, probability in QUARTILE_PROBABILITIES.items()
        }
        iqr_margin = IQR_MULTIPLIER * (quartiles["q3"] - quartiles["q1"])
        lower = quartiles["q1"] - iqr_margin - TOLERANCE
        upper = quartiles["q3"] + iqr_margin + TOLERANCE
        start = np.where(minimum == maximum, minimum - 0.5, minimum)
        span = np.where(minimum == maximum, 1, maximum - minimum)
        bin_idx = (
            np.nan_to_num(
                (x - start[group_idx] + TOLERANCE) * NUM_BARS / span[group_idx]
            )
            .clip(max=NUM_BARS - 1)
            .astype(int)
        )
        bin_counts = np.bincount(
            group_idx * NUM_BARS + bin_idx, minlength=len(n) * NUM_BARS
        )
        return {
            "mean_value": mean,
            "std_value": pa.array(np.sqrt(sum_squares / (n - 1)), mask=n < 2),
            "deviation": np.sqrt(sum_squares / n),
            "skewness": np.where((n < 3) | (sum_squares**3 == 0), 0.0, skewness),
            "minimum": minimum,
            "maximum": maximum,
            **quartiles,
            "outlier_count": sum_by_group(
                (x < lower[group_idx]) | (x > upper[group_idx])
            ).astype(np.int64),
            "is_indicator": sum_by_group((x != 0) & (x != 1)) == 0,
            "bin_counts": pa.ListArray.from_arrays(
                np.arange(len(n) + 1, dtype=np.int32) * NUM_BARS, bin_counts
            ),
        }


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its group."""
    return np.arange(lengths.sum()) - _starts(lengths).repeat(lengths)
