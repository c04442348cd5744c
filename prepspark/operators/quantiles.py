"""Exact, linearly interpolated quartiles without sorting a column or holding it in one task.

Spark's `percentile` gathers all distinct values of a column in one buffer. Here an initial pass counts
values in logarithmic buckets, and each later pass splits only the buckets that contain a target rank. A
pass is a plain hash aggregation that shuffles bucket counts. Millions of rows take two passes, and each
additional pass handles roughly 10,000 times as many. Approximate mode stops as soon as the buckets are
small enough, usually after two passes at any size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from prepspark.functions.families import is_finite
from prepspark.functions.formulas import BOUND_DIGITS, NOISE_DIGITS, IQR_MULTIPLIER
from prepspark.functions.rounding import round_half_up
from prepspark.functions.sql import array, column, double
from prepspark.operators import ordering
from prepspark.operators.long_form import feature_lookup_sql
from prepspark.operators.ordering import GROUP_ROWS, POSITION, RANGE_ROWS, RANGE_START
from prepspark.operators.skew import KeySalting
from prepspark.settings import QUANTILE_BUCKETS

QUARTILE_PROBABILITIES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Upper bound on an approximate quartile's rank error, as a fraction of the value count.
ESTIMATE_RANK_ERROR = 0.001

# ln of the smallest positive double is above -750, so this offset keeps positive and negative buckets disjoint.
_LOG_OFFSET = 750
# Buckets per unit of ln(x) in the initial pass. Very wide tables get fewer, to stay within the bucket budget.
_MAX_RESOLUTION = 256
_TYPICAL_LOG_RANGE = 32
_MIN_SUB_BUCKETS = 16


class Quartiles(NamedTuple):
    q1: float
    median: float
    q3: float

    @property
    def iqr(self) -> float:
        return self.q3 - self.q1

    @property
    def fences(self) -> tuple[float, float]:
        return self.q1 - IQR_MULTIPLIER * self.iqr, self.q3 + IQR_MULTIPLIER * self.iqr

    @property
    def bounds(self) -> tuple[float, float]:
        """The rounded IQR fences, which are reported and applied as outlier bounds."""
        lower, upper = (
            round_half_up(round_half_up(fence, NOISE_DIGITS), BOUND_DIGITS)
            for fence in self.fences
        )
        return lower, upper


class RankedValues(NamedTuple):
    """A feature's value count and selected order statistics, keyed by 0-based rank."""

    size: int
    at: dict[int, float]

    def quantile(self, probability: float) -> float:
        lower, upper = (self.at[rank] for rank in _ranks(self.size, probability))
        weight = (self.size - 1) * probability % 1
        return lower if lower == upper else (1 - weight) * lower + weight * upper

    def quartiles(self) -> Quartiles:
        return Quartiles(*map(self.quantile, QUARTILE_PROBABILITIES.values()))

    def filled(self, missing_count: int, fill_value: float) -> RankedValues:
        """Return the values at the quartile ranks after imputing `fill_value`, which shifts higher values up in rank."""
        values_by_rank = {
            rank: min(
                max(fill_value, self.at.get(rank - missing_count, -math.inf)),
                self.at.get(rank, math.inf),
            )
            for rank in _quartile_ranks(self.size + missing_count)
        }
        return RankedValues(self.size + missing_count, values_by_rank)


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of `size` feature values in [`low`, `high`], beginning at the 0-based rank `start`."""

    feature: int
    start: int
    size: int
    low: float
    high: float

    def settles(self, rank: int, allowed_error: float) -> bool:
        """Return whether `value_at` is exact or within the allowed rank error."""
        return (
            self.low == self.high
            or rank in (self.start, self.start + self.size - 1)
            or self.size <= allowed_error
        )

    def value_at(self, rank: int) -> float:
        if rank == self.start + self.size - 1:
            return self.high
        return min(
            self.high,
            self.low + (self.high - self.low) * ((rank - self.start) / (self.size - 1)),
        )


class _Histogram(NamedTuple):
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def bucket_of(self, feature: int, rank: int, start: int = 0) -> _Bucket:
        ends = start + np.cumsum(self.sizes)
        index = int(np.searchsorted(ends, rank, side="right"))
        size = int(self.sizes[index])
        return _Bucket(
            feature,
            int(ends[index]) - size,
            size,
            float(self.lows[index]),
            float(self.highs[index]),
        )


def compute_feature_quartiles(
    values: DataFrame,
    num_features: int,
    exact: bool = True,
    initial_counts: pa.Table | None = None,
) -> dict[int, Quartiles]:
    """Compute the quartiles of each melted feature, reusing the result of `count_initial_buckets` if provided.

    Features without values are omitted.
    """
    counts = (
        count_initial_buckets(values, num_features)
        if initial_counts is None
        else initial_counts
    )
    ranked_values = _find_values_at_ranks(
        values, counts, num_features, lambda _, size: _quartile_ranks(size), exact
    )
    return {feature: ranked.quartiles() for feature, ranked in ranked_values.items()}


def find_ranked_values_for_imputation(
    values: DataFrame, initial_counts: pa.Table, missing_counts: Sequence[int]
) -> dict[int, RankedValues]:
    """Find the order statistics needed for each melted feature's exact quartiles before and after imputation."""

    def get_target_ranks(feature: int, size: int) -> list[int]:
        imputed_ranks = _quartile_ranks(size + missing_counts[feature])
        ranks = (
            *_quartile_ranks(size),
            *imputed_ranks,
            *(rank - missing_counts[feature] for rank in imputed_ranks),
        )
        return [rank for rank in ranks if 0 <= rank < size]

    return _find_values_at_ranks(
        values, initial_counts, len(missing_counts), get_target_ranks, exact=True
    )


def exact_quantile(df: DataFrame, column_name: str, probability: float) -> float | None:
    """Compute an exact quantile of a column of finite numbers. Return None if it has no non-null values."""
    values = df.select(
        lit(0).alias("feature"), column(column_name).cast("double").alias("x")
    ).filter("x IS NOT NULL")
    ranked_values = _find_values_at_ranks(
        values,
        count_initial_buckets(values, 1),
        1,
        lambda _, size: _ranks(size, probability),
        exact=True,
    )
    return ranked_values[0].quantile(probability) if ranked_values else None


def count_initial_buckets(
    values: DataFrame, num_features: int, *extra_aggs: str
) -> pa.Table:
    """Count the first `num_features` features in logarithmic buckets. The rest get one bucket each, for `extra_aggs`."""
    return _aggregate_buckets(
        values,
        "feature",
        f"IF(feature < {num_features}, {_log_bucket_sql(values, num_features)}, 0)",
        *extra_aggs,
    )


def count_initial_buckets_with_missing(
    raw_values: DataFrame, num_features: int
) -> pa.Table:
    """Count initial buckets for unfiltered values. A feature's nulls get one bucket; NaN and infinity share another."""
    # Buckets -1 and 1 are safe sentinels because no finite value maps to them.
    bucket_sql = f"CASE WHEN {is_finite('x')} THEN {_log_bucket_sql(raw_values, num_features)} WHEN x IS NULL THEN -1 ELSE 1 END"
    return _aggregate_buckets(raw_values, "feature", bucket_sql)


def _log_bucket_sql(values: DataFrame, num_features: int) -> str:
    bucket_budget = QUANTILE_BUCKETS.of(values.sparkSession)
    resolution = max(
        1, min(_MAX_RESOLUTION, bucket_budget // (_TYPICAL_LOG_RANGE * num_features))
    )
    return f"bigint(signum(x) * (ln(abs(x)) + {_LOG_OFFSET}) * {resolution})"


def _find_values_at_ranks(
    values: DataFrame,
    initial_counts: pa.Table,
    num_features: int,
    get_ranks: Callable[[int, int], Iterable[int]],
    exact: bool,
) -> dict[int, RankedValues]:
    """Find each feature's values at the ranks returned by `get_ranks(feature, value_count)`."""
    bucket_budget = QUANTILE_BUCKETS.of(values.sparkSession)
    rank_error = 0 if exact else ESTIMATE_RANK_ERROR
    sizes: dict[int, int] = {}
    rank_buckets: dict[tuple[int, int], _Bucket] = {}
    for feature, histogram in _iter_histograms(initial_counts, "feature"):
        sizes[feature] = int(histogram.sizes.sum())
        for rank in get_ranks(feature, sizes[feature]):
            rank_buckets[feature, rank] = histogram.bucket_of(feature, rank)

    def is_resolved(feature: int, rank: int) -> bool:
        return rank_buckets[feature, rank].settles(rank, rank_error * sizes[feature])

    while unresolved := {
        key: bucket for key, bucket in rank_buckets.items() if not is_resolved(*key)
    }:
        sub_histograms = _split_buckets(
            values, set(unresolved.values()), num_features, bucket_budget
        )
        for (feature, rank), bucket in unresolved.items():
            rank_buckets[feature, rank] = sub_histograms[bucket].bucket_of(
                feature, rank, bucket.start
            )

    ranked_values = {feature: RankedValues(size, {}) for feature, size in sizes.items()}
    for (feature, rank), bucket in rank_buckets.items():
        ranked_values[feature].at[rank] = bucket.value_at(rank)
    return ranked_values


def compute_group_quartiles(
    values: DataFrame, group_cols: Sequence[str], salting: KeySalting, weight: str = "1"
) -> DataFrame:
    """Compute the exact `q1`, `median` and `q3` of non-null `x` for any number of groups.

    Groups known to be small use Spark's `percentile`. Hot-key groups are split into sorted ranges, and
    only the ranges that contain a target rank are read again.
    """
    keys = [column(name) for name in group_cols]
    regular_df, hot_df = salting.split(values.filter("x IS NOT NULL"))
    percentiles = regular_df.groupBy(*keys).agg(
        expr(
            f"percentile(x, {array(map(double, QUARTILE_PROBABILITIES.values()))}, {weight}) AS q"
        )
    )
    quartiles = percentiles.select(
        *keys,
        *(
            expr(f"q[{index}] AS {name}")
            for index, name in enumerate(QUARTILE_PROBABILITIES)
        ),
    )
    if hot_df is None:
        return quartiles
    counts = hot_df.groupBy(*keys, "x").agg(expr(f"sum({weight}) AS copies"))
    ranged_df = ordering.assign_sorted_ranges(counts, [*group_cols, "x"])
    rank_filters = [
        _contains_rank_sql(RANGE_START, RANGE_ROWS, probability, round_fn)
        for probability in QUARTILE_PROBABILITIES.values()
        for round_fn in ("floor", "ceil")
    ]
    offsets = ordering.compute_range_offsets(ranged_df, group_cols, "copies").filter(
        " OR ".join(rank_filters)
    )
    ranked_df = ordering.with_positions_from_offsets(
        ranged_df, offsets, group_cols, ["x"], "copies"
    )
    quartile_aggs = [
        expr(f"{_interpolation_sql(probability)} AS {name}")
        for name, probability in QUARTILE_PROBABILITIES.items()
    ]
    return quartiles.unionByName(ranked_df.groupBy(*keys).agg(*quartile_aggs))


def _ranks(size: int, probability: float) -> tuple[int, int]:
    position = (size - 1) * probability
    return math.floor(position), math.ceil(position)


def _quartile_ranks(size: int) -> list[int]:
    return [
        rank
        for probability in QUARTILE_PROBABILITIES.values()
        for rank in _ranks(size, probability)
    ]


def _contains_rank_sql(
    start_col: str, size_col: str, probability: float, round_fn: str
) -> str:
    return f"{round_fn}(({GROUP_ROWS} - 1) * {probability}D) BETWEEN {start_col} AND {start_col} + {size_col} - 1"


def _interpolation_sql(probability: float) -> str:
    lower, upper = (
        f"max(IF({_contains_rank_sql(POSITION, 'copies', probability, round_fn)}, x, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"((max({GROUP_ROWS}) - 1) * {probability}D % 1)"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def _split_buckets(
    values: DataFrame, buckets: set[_Bucket], num_features: int, bucket_budget: int
) -> dict[_Bucket, _Histogram]:
    """Build a finer histogram for each bucket: one sub-bucket per value if it is small, otherwise equal-width ones."""
    buckets_by_feature: dict[int, list[_Bucket]] = defaultdict(list)
    for bucket in buckets:
        buckets_by_feature[bucket.feature].append(bucket)
    max_buckets_per_feature = max(map(len, buckets_by_feature.values()))
    slots: list[_Bucket | None] = [None] * (max_buckets_per_feature * num_features)
    for feature, feature_buckets in buckets_by_feature.items():
        for index, bucket in enumerate(feature_buckets):
            slots[index * num_features + feature] = bucket

    lows = [bucket and bucket.low for bucket in slots]
    highs = [bucket and bucket.high for bucket in slots]
    cases = (
        f"WHEN x >= {feature_lookup_sql(lows[offset : offset + num_features])} AND x <= {feature_lookup_sql(highs[offset : offset + num_features])}"
        f" THEN {offset} + feature"
        for offset in range(0, len(slots), num_features)
    )
    matched_df = values.selectExpr(
        "x", f"CASE {' '.join(cases)} ELSE -1 END AS slot"
    ).filter("slot >= 0")
    num_sub_buckets = max(_MIN_SUB_BUCKETS, bucket_budget // len(buckets))
    spans = [
        bucket.high - bucket.low if bucket and bucket.size > num_sub_buckets else None
        for bucket in slots
    ]
    sub_bucket_sql = f"coalesce(floor((x - {feature_lookup_sql(lows, 'slot')}) / {feature_lookup_sql(spans, 'slot')} * {num_sub_buckets}), x)"
    counts = _aggregate_buckets(
        matched_df, "slot", sub_bucket_sql if any(spans) else "x"
    )
    return {
        slots[slot]: histogram for slot, histogram in _iter_histograms(counts, "slot")
    }


def _aggregate_buckets(
    values: DataFrame, group_col: str, bucket_sql: str, *extra_aggs: str
) -> pa.Table:
    """Compute the `size`, `low` and `high` of each group's buckets. `bucket_sql` must be non-decreasing in `x`."""
    aggregates = map(
        expr, ("count(*) AS size", "min(x) AS low", "max(x) AS high", *extra_aggs)
    )
    return (
        values.groupBy(group_col, expr(f"coalesce({bucket_sql}, 0) AS bucket"))
        .agg(*aggregates)
        .drop("bucket")
        .toArrow()
    )


def _iter_histograms(
    counts: pa.Table, group_col: str
) -> Iterator[tuple[int, _Histogram]]:
    """Yield each group's ID and histogram, with buckets in ascending order."""
    table = counts.sort_by([(group_col, "ascending"), ("low", "ascending")])
    groups, sizes, lows, highs = (
        table[name].to_numpy() for name in (group_col, "size", "low", "high")
    )
    group_ids, starts = np.unique(groups, return_index=True)
    for group_id, start, end in zip(group_ids, starts, [*starts[1:], len(groups)]):
        yield int(group_id), _Histogram(
            sizes[start:end], lows[start:end], highs[start:end]
        )
