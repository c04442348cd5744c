"""Approximate distinct counts and frequent values, using fixed-size sketches to avoid shuffling the values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from prepspark.functions.sql import array, quoted
from prepspark.operators.profile import CARDINALITY_THRESHOLDS, count_distinct_values
from prepspark.operators.statistics import TOP_VALUES_LIMIT, aggregate_features

# 2^15 registers give a standard error of 0.6%.
_REGISTER_BITS = 15
_EXACT_RECOUNT_THRESHOLD = 2 * max(CARDINALITY_THRESHOLDS.values())
# With this many counters, the error in each frequency is below 0.03% of the total value count.
_MAX_TRACKED_ITEMS = 10_000


@dataclass(frozen=True)
class DistinctEstimate:
    value_count: int = 0
    distinct_count: int = 0


@dataclass(frozen=True)
class TopValuesEstimate:
    value_count: int = 0
    top_values: tuple[tuple[str, int], ...] = ()


def estimate_distinct(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DistinctEstimate]:
    """Estimate distinct counts with HyperLogLog. Low-cardinality columns are recounted, so cardinality levels are exact."""
    hashes_sql = array(
        f"IF({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in columns
    )
    stats_by_feature = aggregate_features(
        _explode_non_null_values(df, hashes_sql),
        {
            "value_count": "count(*)",
            "distinct_count": f"hll_sketch_estimate(hll_sketch_agg(x, {_REGISTER_BITS}))",
        },
    )
    estimates = {
        name: DistinctEstimate(**stats_by_feature.get(feature, {}))
        for feature, name in enumerate(columns)
    }
    recount_cols = [
        name
        for name, estimate in estimates.items()
        if estimate.distinct_count <= _EXACT_RECOUNT_THRESHOLD
    ]
    exact_counts = {
        name: DistinctEstimate(estimates[name].value_count, n)
        for name, n in count_distinct_values(df, recount_cols).items()
    }
    return estimates | exact_counts


def estimate_top_values(
    df: DataFrame, columns: Sequence[str], k: int = TOP_VALUES_LIMIT
) -> dict[str, TopValuesEstimate]:
    """Estimate the `k` most frequent values of each string column with a frequent-items sketch.

    The sketch only reports values whose frequency exceeds its error bound. If there are fewer than `k`, the
    rest are equally rare within that bound, so the result is padded with arbitrary values with a count of 1.
    """
    stats_by_feature = aggregate_features(
        _explode_non_null_values(df, array(map(quoted, columns))),
        {
            "value_count": "count(*)",
            "frequent": f"approx_top_k(x, {k}, {_MAX_TRACKED_ITEMS})",
            "spares": array(
                f"min(IF(pmod(hash(x), {k}) = {bucket}, x, NULL))"
                for bucket in range(k)
            ),
        },
    )
    estimates = dict.fromkeys(columns, TopValuesEstimate())
    for feature, sketch in stats_by_feature.items():
        counts = {
            fallback: 1 for fallback in sketch["spares"] if fallback is not None
        } | dict(sketch["frequent"])
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        estimates[columns[feature]] = TopValuesEstimate(
            sketch["value_count"], tuple(ranked[:k])
        )
    return estimates


def _explode_non_null_values(df: DataFrame, array_sql: str) -> DataFrame:
    return df.selectExpr(f"posexplode({array_sql}) AS (feature, x)").filter(
        "x IS NOT NULL"
    )
