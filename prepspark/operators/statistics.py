"""Lazily computed, cached per-column statistics for a table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, struct, xxhash64
from pyspark.sql.types import DoubleType, FloatType

from prepspark.functions import formulas
from prepspark.functions.families import scalar_columns
from prepspark.functions.rounding import percent
from prepspark.functions.sql import column, quoted
from prepspark.operators.long_form import (
    ValueCounts,
    melt,
    melt_with_nulls,
    feature_lookup_sql,
)
from prepspark.operators.quantiles import (
    Quartiles,
    RankedValues,
    compute_feature_quartiles,
    count_initial_buckets,
    count_initial_buckets_with_missing,
    find_ranked_values_for_imputation,
)
from prepspark.settings import BROADCAST_BYTES
from prepspark.sources.scratch import materialize

TOP_VALUES_LIMIT = 5

_BYTES_PER_HASH = 16
_MOMENT_AGGREGATES = {
    "count": "count(x)",
    "mean": formulas.mean("x"),
    "variance": "var_pop(x)",
    "minimum": "min(x)",
    "maximum": "max(x)",
}


@dataclass(frozen=True)
class Moments:
    """Count, mean, population variance, minimum and maximum of a column."""

    count: int = 0
    mean: float | None = None
    variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def population_deviation(self) -> float | None:
        return math.sqrt(self.variance) if self.count else None

    @property
    def sample_deviation(self) -> float | None:
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.count > 1
            else None
        )


@dataclass(frozen=True)
class Distribution:
    """Distribution statistics for a numeric column.

    Skewness (G1) and excess kurtosis (G2) are bias-corrected. They require at least three and four values
    respectively, and are 0 for a constant column. `outliers` counts values outside the unrounded IQR fences, and
    `out_of_bounds` counts those that the rounded bounds would clip or drop. An indicator contains only 0 and 1.
    """

    moments: Moments = Moments()
    quartiles: Quartiles | None = None
    skewness: float | None = None
    kurtosis: float | None = None
    outliers: int = 0
    out_of_bounds: int = 0
    is_indicator: bool = True

    @classmethod
    def from_sums(
        cls,
        quartiles: Quartiles,
        count: int,
        extremes: Sequence[float],
        sums: Sequence[float],
        **extra_fields: Any,
    ) -> Distribution:
        """Build a distribution from the sums of the first four powers of (x - median).

        The median is always within one standard deviation of the mean, which avoids catastrophic cancellation.
        """
        d1, d2, d3, d4 = (total / count for total in sums)
        variance = max(d2 - d1 * d1, 0.0)
        skewness, kurtosis = (
            0.0 if count >= min_count else None for min_count in (3, 4)
        )
        if variance and count >= 3:
            biased_skewness = (
                (d3 - d1 * (3 * d2 - 2 * d1 * d1)) / variance / math.sqrt(variance)
            )
            skewness = biased_skewness * math.sqrt(count * (count - 1)) / (count - 2)
        if variance and count >= 4:
            biased_kurtosis = (
                (d4 - d1 * (4 * d3 - d1 * (6 * d2 - 3 * d1 * d1))) / variance / variance
            )
            kurtosis = (
                ((count + 1) * (biased_kurtosis - 3) + 6)
                * (count - 1)
                / ((count - 2) * (count - 3))
            )
        return cls(
            Moments(count, quartiles.median + d1, variance, *extremes),
            quartiles,
            skewness,
            kurtosis,
            **extra_fields,
        )

    @property
    def outlier_pct(self) -> float | None:
        return percent(self.outliers, self.moments.count)


@dataclass(frozen=True)
class Frequencies:
    """A column's distinct count and its most frequent values as (text, count) pairs."""

    distinct_count: int = 0
    top_values: tuple[tuple[str, int], ...] = ()


def compute_feature_moments(melted_df: DataFrame) -> dict[int, Moments]:
    """Compute the moments of each melted feature that has at least one value."""
    return {
        feature: Moments(**metrics)
        for feature, metrics in aggregate_features(
            melted_df, _MOMENT_AGGREGATES
        ).items()
    }


def is_feature_outlier(quartiles: Sequence[Quartiles | None]) -> str:
    """Return a SQL predicate that is true when a melted value is outside its feature's IQR fences."""
    lower = feature_lookup_sql(
        q and q.fences[0] - formulas.TOLERANCE for q in quartiles
    )
    upper = feature_lookup_sql(
        q and q.fences[1] + formulas.TOLERANCE for q in quartiles
    )
    return formulas.is_out_of_bounds("x", lower, upper)


def aggregate_features(
    melted_df: DataFrame, aggregates: Mapping[str, str]
) -> dict[int, dict[str, Any]]:
    """Run named SQL aggregates over each melted feature."""
    rows = (
        melted_df.groupBy("feature")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
        .collect()
    )
    return {row[0]: dict(zip(aggregates, row[1:])) for row in rows}


class TableStats:
    """Statistics for a table in which null is the only missing value.

    Each call computes statistics for all requested columns together and caches the results, so profiling,
    rule evaluation and stage fitting share the same scans. With `exact=False`, quartiles are
    approximated, which takes fewer passes.
    """

    def __init__(self, df: DataFrame, exact: bool = True):
        self.df = df
        self.exact = exact
        self._row_count: int | None = None
        self._known: dict[str, dict[str, Any]] = defaultdict(dict)
        self._earlier: TableStats | None = None
        self._unchanged: frozenset[str] = frozenset()

    def carried_to(
        self,
        df: DataFrame,
        unchanged_columns: Collection[str],
        fill_values: Mapping[str, float] | None = None,
    ) -> TableStats:
        """Return statistics for a table with the same rows, reusing cached results for its unchanged columns.

        If `rank_for_filling` was called, quartiles are also derived for the columns imputed with `fill_values`.
        """
        new_stats = TableStats(df, self.exact)
        new_stats._row_count, new_stats._earlier, new_stats._unchanged = (
            self._row_count,
            self,
            frozenset(unchanged_columns),
        )
        for statistic, cache in self._known.items():
            new_stats._known[statistic] = {
                name: value
                for name, value in cache.items()
                if name in unchanged_columns
            }
        for name, fill_value in (fill_values or {}).items():
            if ranked := self._known["ranked"].get(name):
                new_stats._known["quartiles"][name] = ranked.filled(
                    self._known["missing"][name], fill_value
                ).quartiles()
        return new_stats

    def source_of(self, columns: Collection[str]) -> DataFrame:
        """Return the earliest upstream DataFrame with these columns unchanged, to skip the joins of later stages."""
        return (
            self._earlier.source_of(columns)
            if self._earlier and self._unchanged.issuperset(columns)
            else self.df
        )

    def row_count(self) -> int:
        if self._row_count is None:
            self._row_count = self.source_of([]).count()
        return self._row_count

    def duplicate_rows(self) -> int:
        """Count rows that are duplicates across all columns, excluding the first occurrence of each.

        Only row hashes are shuffled at first. If few hashes repeat, only the matching rows are compared in full.
        """
        float_columns = {
            field.name
            for field in self.df.schema
            if isinstance(field.dataType, (FloatType, DoubleType))
        }
        # Add zero to normalise -0.0 to 0.0: they compare equal but hash differently.
        hash_inputs = [
            column(name) + 0.0 if name in float_columns else column(name)
            for name in scalar_columns(self.df)
        ]
        hashed_df = self.df.select(
            struct("*").alias("row"), xxhash64(lit(0), *hash_inputs).alias("hash")
        )
        max_broadcast_hashes = (
            BROADCAST_BYTES.of(self.df.sparkSession) // _BYTES_PER_HASH
        )
        duplicate_hashes_df = materialize(
            hashed_df.groupBy("hash").count().filter("count > 1"), "repeated-rows"
        )
        hash_count, candidate_count = duplicate_hashes_df.agg(
            F.count("*"), F.sum("count")
        ).first()
        if hash_count > max_broadcast_hashes:
            return self.row_count() - self.df.distinct().count()
        return (
            candidate_count
            - hashed_df.join(broadcast(duplicate_hashes_df), "hash", "semi")
            .distinct()
            .count()
            if hash_count
            else 0
        )

    def unique_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the columns that have a distinct value in every row.

        Approximate distinct counts rule out most columns, and the remaining candidates are counted exactly.
        """
        if not columns:
            return []
        estimate_exprs = (f"approx_count_distinct({quoted(name)})" for name in columns)
        self._row_count, *estimates = (
            self.source_of(columns).selectExpr("count(*)", *estimate_exprs).first()
        )
        candidates = [
            name
            for name, estimate in zip(columns, estimates)
            if 2 * estimate > self._row_count
        ]
        return [
            name
            for name, freqs in self.frequencies(candidates).items()
            if freqs.distinct_count == self._row_count
        ]

    def missing_counts(self, columns: Sequence[str] | None = None) -> dict[str, int]:
        return self._remembered(
            "missing",
            self.df.columns if columns is None else columns,
            self._count_missing,
        )

    def moments(self, columns: Sequence[str]) -> dict[str, Moments]:
        return self._remembered("moments", columns, self._measure_moments)

    def quartiles(self, columns: Sequence[str]) -> dict[str, Quartiles | None]:
        return self._remembered("quartiles", columns, self._measure_quartiles)

    def count_buckets(self, columns: Sequence[str]) -> None:
        """Eagerly run the first exact-quartile pass over numeric columns, since it also yields null and row counts."""
        self._remembered("buckets", self._unranked(columns), self._measure_buckets)

    def rank_for_filling(self, columns: Sequence[str]) -> None:
        """Compute exact quartiles so that they can be updated without a rescan after imputing any numeric constant."""
        self._remembered("ranked", self._unranked(columns), self._measure_ranks)

    def moments_and_quartiles(
        self, moment_columns: Sequence[str], quartile_columns: Sequence[str]
    ) -> tuple[dict[str, Moments], dict[str, Quartiles | None]]:
        """Return moments and quartiles for the respective columns, computing the moments in the first quartile pass."""
        pending_quartiles = self._unranked(quartile_columns)
        pending_moments = [
            name for name in moment_columns if name not in self._known["moments"]
        ]
        if pending_quartiles and pending_moments:
            moment_exprs = (
                f"{_MOMENT_AGGREGATES[name]} AS {name}" for name in ("mean", "variance")
            )
            counts = count_initial_buckets(
                self._melted([*pending_quartiles, *pending_moments]),
                len(pending_quartiles),
                *moment_exprs,
            )
            is_quartile_feature = pc.field("feature") < len(pending_quartiles)
            quartiles = compute_feature_quartiles(
                self._melted(pending_quartiles),
                len(pending_quartiles),
                self.exact,
                counts.filter(is_quartile_feature),
            )
            self._known["quartiles"].update(
                (name, quartiles.get(feature))
                for feature, name in enumerate(pending_quartiles)
            )
            self._known["moments"].update(dict.fromkeys(pending_moments, Moments()))
            for row in counts.filter(~is_quartile_feature).to_pylist():
                metrics = (
                    row[name] for name in ("size", "mean", "variance", "low", "high")
                )
                self._known["moments"][
                    pending_moments[row["feature"] - len(pending_quartiles)]
                ] = Moments(*metrics)
        return self.moments(moment_columns), self.quartiles(quartile_columns)

    def distributions(self, columns: Sequence[str]) -> dict[str, Distribution]:
        return self._remembered("distributions", columns, self._measure_distributions)

    def frequencies(self, columns: Sequence[str]) -> dict[str, Frequencies]:
        return self._remembered("frequencies", columns, self._measure_frequencies)

    def _remembered(
        self,
        statistic: str,
        columns: Sequence[str],
        compute: Callable[[list[str]], list],
    ) -> dict[str, Any]:
        cache = self._known[statistic]
        if uncached_columns := [
            name for name in dict.fromkeys(columns) if name not in cache
        ]:
            cache.update(zip(uncached_columns, compute(uncached_columns)))
        return {name: cache[name] for name in columns}

    def _melted(self, columns: list[str]) -> DataFrame:
        return melt(self.source_of(columns), columns)

    def _unranked(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name not in self._known["quartiles"]]

    def _counted_buckets(self, columns: list[str]) -> pa.Table | None:
        """Return the cached bucket counts from the first quartile pass, or None if any column is uncached."""
        cache = self._known["buckets"]
        if not all(name in cache for name in columns):
            return None
        return pa.concat_tables(
            cache[name].append_column("feature", pa.repeat(feature, len(cache[name])))
            for feature, name in enumerate(columns)
        )

    def _count_missing(self, columns: list[str]) -> list[int]:
        count_exprs = (f"count({quoted(name)})" for name in columns)
        counts = self.source_of(columns).selectExpr("count(*)", *count_exprs).first()
        self._row_count = counts[0]
        return [counts[0] - count for count in counts[1:]]

    def _measure_moments(self, columns: list[str]) -> list[Moments]:
        moments = compute_feature_moments(self._melted(columns))
        return [moments.get(feature, Moments()) for feature in range(len(columns))]

    def _measure_quartiles(self, columns: list[str]) -> list[Quartiles | None]:
        quartiles = compute_feature_quartiles(
            self._melted(columns),
            len(columns),
            self.exact,
            self._counted_buckets(columns),
        )
        return [quartiles.get(feature) for feature in range(len(columns))]

    def _measure_buckets(self, columns: list[str]) -> list[pa.Table]:
        counts = count_initial_buckets_with_missing(
            melt_with_nulls(self.source_of(columns), columns), len(columns)
        )
        self._row_count = sum(counts["size"].to_pylist()) // len(columns)
        null_counts = {
            row["feature"]: row["size"]
            for row in counts.filter(pc.is_null(counts["low"])).to_pylist()
        }
        self._known["missing"].update(
            (name, null_counts.get(feature, 0)) for feature, name in enumerate(columns)
        )
        counts = counts.filter(pc.is_finite(counts["low"]))
        features = counts["feature"]
        buckets = counts.drop_columns("feature")
        return [
            buckets.filter(pc.equal(features, feature))
            for feature in range(len(columns))
        ]

    def _measure_ranks(self, columns: list[str]) -> list[RankedValues | None]:
        self.count_buckets(columns)
        null_counts = list(self.missing_counts(columns).values())
        ranked_by_feature = find_ranked_values_for_imputation(
            self._melted(columns), self._counted_buckets(columns), null_counts
        )
        ranked = [ranked_by_feature.get(feature) for feature in range(len(columns))]
        self._known["quartiles"].update(
            (name, values and values.quartiles())
            for name, values in zip(columns, ranked)
        )
        return ranked

    def _measure_distributions(self, columns: list[str]) -> list[Distribution]:
        quartiles = list(self.quartiles(columns).values())
        lower, upper = (
            feature_lookup_sql(q and q.bounds[index] for q in quartiles)
            for index in (0, 1)
        )
        melted_df = self._melted(columns).selectExpr(
            "*", f"x - {feature_lookup_sql(q and q.median for q in quartiles)} AS d"
        )
        aggregates = {
            "count": "count(*)",
            "extremes": "array(min(x), max(x))",
            "sums": "array(sum(d), sum(d * d), sum(d * d * d), sum(d * d * d * d))",
            "outliers": f"count_if({is_feature_outlier(quartiles)})",
            "out_of_bounds": f"count_if({formulas.is_out_of_bounds('x', lower, upper)})",
            "is_indicator": "every(x = 0 OR x = 1)",
        }
        distributions = [Distribution()] * len(columns)
        for feature, metrics in aggregate_features(melted_df, aggregates).items():
            distributions[feature] = Distribution.from_sums(
                quartiles[feature], **metrics
            )
        self._known["moments"].update(
            (name, dist.moments) for name, dist in zip(columns, distributions)
        )
        return distributions

    def _measure_frequencies(self, columns: list[str]) -> list[Frequencies]:
        counts = ValueCounts.of(self.source_of(columns), columns)
        # Both union branches reference value_count, so Spark shuffles the values once and reuses the exchange.
        distinct_counts_df = (
            counts.present()
            .groupBy("feature")
            .agg(expr("count_if(value_count > 0) AS distinct_count"))
        )
        rows_by_feature: dict[int, list[Row]] = defaultdict(list)
        for row in (
            counts.most_frequent(TOP_VALUES_LIMIT)
            .unionByName(distinct_counts_df, allowMissingColumns=True)
            .collect()
        ):
            rows_by_feature[row.feature].append(row)
        frequencies = [Frequencies()] * len(columns)
        for feature, rows in rows_by_feature.items():
            count_row, *top_rows = sorted(rows, key=lambda row: row.place or 0)
            frequencies[feature] = Frequencies(
                count_row.distinct_count,
                tuple((r.category, r.value_count) for r in top_rows),
            )
        return frequencies
