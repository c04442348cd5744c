"""Chart data: equal-width histograms for numeric columns and top value counts for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from prepspark.functions.families import numeric_columns, scalar_columns
from prepspark.functions.formulas import TOLERANCE
from prepspark.functions.rounding import ratio
from prepspark.operators.long_form import ValueCounts, melt, feature_lookup_sql
from prepspark.operators.statistics import TableStats

NUM_BARS = 12
# Number of columns shown by each chart type.
STAGE_CHART_COLUMNS = 4
OUTLIER_CHART_COLUMNS = 8
MISSING_CHART_COLUMNS = 10


@dataclass(frozen=True)
class Bar:
    """A bar for a `category` or a bin starting at `left_edge`. `height` is its count divided by the largest count."""

    bar_no: int
    value_count: int
    height: float
    left_edge: float | None = None
    category: str | None = None


def bin_index_sql(x: str, start: str, span: str) -> str:
    """Return SQL for a value's 0-based bin index. Bins are left-closed, and the last is also right-closed."""
    return f"int(least(floor(({x} - {start} + {TOLERANCE}D) * {NUM_BARS} / {span}), {NUM_BARS - 1}))"


def compute_histograms(
    values: DataFrame, ranges: Mapping[int, tuple[float, float]], weight: str = "1"
) -> dict[int, list[Bar]]:
    """Compute a histogram for each melted feature over its (minimum, maximum) range, including empty bins.

    A feature with constant value v uses the range v-0.5 to v+0.5.
    """
    if not ranges:
        return {}
    features = range(max(ranges) + 1)
    starts = {
        feature: low - 0.5 if low == high else low
        for feature, (low, high) in ranges.items()
    }
    spans = {feature: (high - low) or 1.0 for feature, (low, high) in ranges.items()}
    bin_sql = bin_index_sql(
        "x",
        feature_lookup_sql(map(starts.get, features)),
        feature_lookup_sql(map(spans.get, features)),
    )
    counts_df = values.groupBy("feature", expr(f"{bin_sql} AS place")).agg(
        expr(f"sum({weight})")
    )
    counts = {
        (feature, bin_idx): count for feature, bin_idx, count in counts_df.collect()
    }
    charts = {}
    for feature in ranges:
        bins = [counts.get((feature, bin_idx), 0) for bin_idx in range(NUM_BARS)]
        charts[feature] = [
            Bar(
                bin_idx + 1,
                count,
                ratio(count, max(bins), 4),
                starts[feature] + spans[feature] * bin_idx / NUM_BARS,
            )
            for bin_idx, count in enumerate(bins)
        ]
    return charts


def compute_category_bars(counts: ValueCounts) -> dict[int, list[Bar]]:
    """Return bars for each feature's most frequent values, in descending order of count."""
    charts: dict[int, list[Bar]] = {}
    for feature, rank, category, count in sorted(
        counts.most_frequent(NUM_BARS).collect()
    ):
        bars = charts.setdefault(feature, [])
        bars.append(
            Bar(
                rank,
                count,
                ratio(count, bars[0].value_count if bars else count, 4),
                category=category,
            )
        )
    return charts


def column_charts(stats: TableStats, columns: Sequence[str]) -> dict[str, list[Bar]]:
    """Build a chart for each column based on its data type, skipping absent and all-null columns."""
    df = stats.df
    numeric = [name for name in numeric_columns(df) if name in columns]
    categorical = [
        name for name in scalar_columns(df) if name in columns and name not in numeric
    ]
    charts = {}
    if numeric:
        moments = stats.moments(numeric).values()
        ranges = {
            feature: (summary.minimum, summary.maximum)
            for feature, summary in enumerate(moments)
            if summary.count
        }
        charts |= {
            numeric[feature]: bars
            for feature, bars in compute_histograms(melt(df, numeric), ranges).items()
        }
    if categorical:
        charts |= {
            categorical[feature]: bars
            for feature, bars in compute_category_bars(
                ValueCounts.of(df, categorical)
            ).items()
        }
    return charts
