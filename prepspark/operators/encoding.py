"""One-hot, label and frequency encoding for categorical columns.

Low-cardinality mappings are inlined in the SQL expression. Larger mappings use lookup tables, which are
broadcast if their measured size allows and otherwise joined with hot keys salted across several tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from prepspark.functions.names import deduplicate_names
from prepspark.functions.sql import array, double, quoted, text
from prepspark.operators.long_form import ValueCounts
from prepspark.operators.ordering import POSITION, with_sorted_positions
from prepspark.operators.skew import KeySalting
from prepspark.operators.statistics import TableStats, aggregate_features
from prepspark.operators.steps import (
    DropColumn,
    FittedStage,
    Keep,
    Rewrite,
    Step,
    columns_with_strategy,
    fit_and_apply,
    get_applicable_strategies,
)
from prepspark.settings import BROADCAST_BYTES
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_small_table

_MAX_INLINE_CATEGORIES = 64
_BYTES_PER_ENTRY = 48


@dataclass(frozen=True)
class OneHot(Step):
    """Replace the column with one 0/1 indicator column per category. Null and unseen values encode as all zeros.

    `names` holds the output column names: the `labels`, suffixed where needed to avoid collisions.
    """

    data_type: str
    categories: Sequence[str]
    names: Sequence[str]

    @property
    def labels(self) -> list[str]:
        return [f"{self.column}_{category}" for category in self.categories]

    @property
    def flags(self) -> str:
        """SQL for an array of all indicator columns."""
        return f"CAST({array(map(quoted, self.names))} AS ARRAY<INT>)"

    @property
    def _place(self) -> str:
        return quoted(f"_place_{self.column}")

    def touches(self) -> str:
        return f"{self.x} IS NOT NULL"

    def attach(self, df: DataFrame) -> DataFrame:
        """Look up the category index once so that each indicator only needs an integer comparison."""
        categories = (
            f"CAST({array(map(text, self.categories))} AS ARRAY<{self.data_type}>)"
        )
        value = f"CAST({self.x} AS {self.data_type})"
        return df.selectExpr(
            "*", f"coalesce(array_position({categories}, {value}), 0) AS {self._place}"
        )

    def outputs(self) -> Mapping[str, str]:
        return {
            name: f"int({self._place} = {position})"
            for position, name in enumerate(self.names, 1)
        }

    def removes(self) -> Sequence[str]:
        return [self.column]

    def figures(self) -> dict[str, Any]:
        return {"distinct_count": len(self.categories), "new_columns": list(self.names)}


@dataclass(frozen=True)
class Recode(Rewrite):
    """Encode categories as label codes or frequencies using an inline map. Null and unseen values map to null."""

    data_type: str
    categories: Sequence[str]
    encoded: Sequence[float]

    def value(self) -> str:
        return f"try_element_at({self._as_map()}, CAST({self.x} AS {self.data_type}))"

    def mapping(self, spark: SparkSession) -> DataFrame:
        """Return the mapping as a DataFrame with `category` and `encoded` columns."""
        return spark.sql(f"SELECT explode({self._as_map()}) AS (category, encoded)")

    def figures(self) -> dict[str, Any]:
        return {"distinct_count": len(self.categories)}

    def _as_map(self) -> str:
        categories = (
            f"CAST({array(map(text, self.categories))} AS ARRAY<{self.data_type}>)"
        )
        encoded_type = "BIGINT" if self.strategy == "label" else "DOUBLE"
        return f"map_from_arrays({categories}, CAST({array(map(double, self.encoded))} AS ARRAY<{encoded_type}>))"


@dataclass(frozen=True)
class Lookup(Rewrite):
    """A high-cardinality variant of `Recode` that joins a `table` of `category`, `value_count` and `encoded`.

    `size_in_bytes` includes this mapping and the smaller ones in its stage, since they share one broadcast limit.
    """

    distinct_count: int
    size_in_bytes: int
    table: DataFrame = field(compare=False)

    def attach(self, df: DataFrame) -> DataFrame:
        lookup = self.table.selectExpr(
            f"category AS {self.x}", f"encoded AS {self.value()}"
        )
        if self.size_in_bytes <= BROADCAST_BYTES.of(df.sparkSession):
            return df.join(broadcast(lookup), self.column, "left")
        counts = self.table.selectExpr(f"category AS {self.x}", "value_count AS _rows")
        return KeySalting.from_counts(counts, [self.column], "_rows").join(
            df, lookup, [self.column], "left"
        )

    def value(self) -> str:
        return quoted(f"_encoded_{self.column}")

    def mapping(self, spark: SparkSession) -> DataFrame:
        return self.table.filter("category IS NOT NULL").select("category", "encoded")

    def figures(self) -> dict[str, Any]:
        return {"distinct_count": self.distinct_count}


@dataclass(frozen=True)
class Vocabulary:
    """Size statistics for a column's categories, plus all (category, count) pairs if its cardinality is low."""

    distinct_count: int = 0
    value_count: int = 0
    size_in_bytes: int = 0
    entries: Sequence[tuple[str, int]] = ()


class Categories:
    """Category counts for multiple columns, computed in a single shuffle and materialized."""

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        counts = ValueCounts.of(df, columns)
        self.columns = list(columns)
        self.counts = replace(counts, table=materialize(counts.table, "categories"))
        sizes = aggregate_features(
            self.counts.present(),
            {
                "distinct_count": "count(*)",
                "value_count": "sum(value_count)",
                "size_in_bytes": f"sum(octet_length({counts.as_text}) + {_BYTES_PER_ENTRY})",
            },
        )
        inline_entries = self._entries(
            [
                f
                for f, size in sizes.items()
                if size["distinct_count"] <= _MAX_INLINE_CATEGORIES
            ]
        )
        self.vocabularies = {
            name: Vocabulary(**sizes.get(feature, {}), entries=inline_entries[feature])
            for feature, name in enumerate(columns)
        }

    def all_of(self, name: str) -> list[str]:
        """Return a column's sorted categories. Intended for low-cardinality or one-hot encoded columns."""
        vocabulary = self.vocabularies[name]
        feature = self.columns.index(name)
        is_cached = len(vocabulary.entries) == vocabulary.distinct_count
        return [
            category
            for category, _ in (
                vocabulary.entries if is_cached else self._entries([feature])[feature]
            )
        ]

    def with_codes(self, columns: Sequence[str]) -> DataFrame:
        """Return the columns' counts with each category's 0-based sorted index as `code`. Nulls get a null code."""
        sizes = {
            self.columns.index(name): self.vocabularies[name].distinct_count
            for name in columns
        }
        table = self.counts.table
        size_table = create_small_table(
            table.sparkSession, sizes.items(), "feature INT, size BIGINT"
        )
        salting = KeySalting.from_counts(size_table, ["feature"], "size")
        is_selected = col("feature").isin(*sizes)
        indexed = with_sorted_positions(
            self.counts.present().filter(is_selected),
            ["feature"],
            self.counts.order,
            salting,
        )
        null_counts = table.filter(is_selected).filter(f"{self.counts.as_text} IS NULL")
        return indexed.withColumnRenamed(POSITION, "code").unionByName(
            null_counts, allowMissingColumns=True
        )

    def lookup(
        self, name: str, strategy: str, table: DataFrame, encoded_sql: str
    ) -> Lookup:
        vocabulary = self.vocabularies[name]
        feature = self.columns.index(name)
        feature_df = table.filter(f"feature = {feature}")
        mapping = feature_df.selectExpr(
            f"{self.counts.slots[feature]} AS category",
            "value_count",
            f"{encoded_sql} AS encoded",
        )
        sizes = (other.size_in_bytes for other in self.vocabularies.values())
        cumulative_bytes = sum(
            size for size in sizes if size <= vocabulary.size_in_bytes
        )
        return Lookup(
            name, strategy, vocabulary.distinct_count, cumulative_bytes, mapping
        )

    def _entries(self, features: list[int]) -> dict[int, list[tuple[str, int]]]:
        """Collect the sorted (category, count) pairs for each of the given features."""
        counts, entries = self.counts, defaultdict(list)
        selected_df = (
            counts.present()
            .filter(col("feature").isin(features))
            .repartition("feature")
        )
        sorted_df = selected_df.sortWithinPartitions(*counts.order).selectExpr(
            "feature", counts.as_text, "value_count"
        )
        for feature, category, count in sorted_df.collect():
            entries[feature].append((category, count))
        return entries


def fit_encoding(stats: TableStats, strategies: Mapping[str, str]) -> FittedStage:
    """Fit one encoder per column. Strings are matched exactly and sorted by code point; null is not a category."""
    df = stats.df
    strategies = get_applicable_strategies("encoding", strategies, df)
    steps: dict[str, Step] = {
        name: (DropColumn if strategy == "drop" else Keep)(name, strategy)
        for name, strategy in strategies.items()
    }
    if columns_to_encode := columns_with_strategy(
        strategies, "onehot", "label", "frequency"
    ):
        categories = Categories(df, columns_to_encode)
        steps |= _fit_onehot(
            df, categories, columns_with_strategy(strategies, "onehot")
        )
        steps |= _fit_labels(df, categories, columns_with_strategy(strategies, "label"))
        steps |= _fit_frequencies(
            df, categories, columns_with_strategy(strategies, "frequency")
        )
    return FittedStage("encoding", tuple(steps.values()))


def encode(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fit and apply the encoding strategies to `df`. NaN and infinity are treated as missing."""
    return fit_and_apply(fit_encoding, df, strategies)


def _fit_onehot(
    df: DataFrame, categories: Categories, columns: Sequence[str]
) -> dict[str, Step]:
    data_types = dict(df.dtypes)
    used_names = list(df.columns)
    steps: dict[str, Step] = {}
    for name in columns:
        step = OneHot(
            name, "onehot", data_types[name], categories.all_of(name), names=()
        )
        steps[name] = step = replace(
            step, names=deduplicate_names(step.labels, used_names)
        )
        used_names += step.names
    return steps


def _fit_labels(
    df: DataFrame, categories: Categories, columns: Sequence[str]
) -> dict[str, Step]:
    high_cardinality = [
        name
        for name in columns
        if categories.vocabularies[name].distinct_count > _MAX_INLINE_CATEGORIES
    ]
    codes = (
        materialize(categories.with_codes(high_cardinality), "codes")
        if high_cardinality
        else None
    )
    steps: dict[str, Step] = {
        name: categories.lookup(name, "label", codes, "code")
        for name in high_cardinality
    }
    for name in set(columns) - set(high_cardinality):
        values = categories.all_of(name)
        steps[name] = Recode(
            name, "label", dict(df.dtypes)[name], values, list(range(len(values)))
        )
    return steps


def _fit_frequencies(
    df: DataFrame, categories: Categories, columns: Sequence[str]
) -> dict[str, Step]:
    steps: dict[str, Step] = {}
    for name in columns:
        vocabulary = categories.vocabularies[name]
        if vocabulary.distinct_count > _MAX_INLINE_CATEGORIES:
            frequency_sql = f"value_count / {vocabulary.value_count}"
            steps[name] = categories.lookup(
                name, "frequency", categories.counts.table, frequency_sql
            )
        else:
            frequencies = [
                count / vocabulary.value_count for _, count in vocabulary.entries
            ]
            steps[name] = Recode(
                name,
                "frequency",
                dict(df.dtypes)[name],
                categories.all_of(name),
                frequencies,
            )
    return steps
