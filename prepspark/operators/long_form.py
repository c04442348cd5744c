"""Unpivot columns into a long-format table of (feature, value).

One small aggregation grouped by feature then computes statistics for all columns in a single scan. Its generated
code doesn't grow with the column count, and partial aggregation shuffles only one row per feature and task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, row_number

from prepspark.functions.families import is_finite
from prepspark.functions.sql import array, numbers, quoted, vector


def melt(df: DataFrame, columns: Sequence[str], *passthrough_exprs: str) -> DataFrame:
    """Unpivot numeric columns into `feature` (0-based column index) and `x`, keeping only finite values."""
    return melt_vectors(df, vector(columns), *passthrough_exprs)


def melt_vectors(df: DataFrame, vector_sql: str, *passthrough_exprs: str) -> DataFrame:
    """Like `melt`, but for a SQL expression that evaluates to an array of doubles."""
    return df.selectExpr(
        *passthrough_exprs, f"posexplode({vector_sql}) AS (feature, x)"
    ).filter(is_finite("x"))


def melt_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like `melt`, but keep null and non-finite values."""
    return df.selectExpr(f"posexplode({vector(columns)}) AS (feature, x)")


def feature_lookup_sql(values: Iterable[float | None], index: str = "feature") -> str:
    """Return SQL that looks up the fitted value for a melted row's feature."""
    return f"{numbers(values)}[{index}]"


@dataclass(frozen=True)
class ValueCounts:
    """Value counts for multiple columns, including nulls.

    `table` has `feature`, `value_count` and one value column per data type, which preserves each type's
    equality and ordering semantics. `slots` holds the name of each feature's value column.
    """

    table: DataFrame
    slots: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> ValueCounts:
        schema = df.schema
        types = [schema[name].dataType.simpleString() for name in columns]
        value_col_by_type = {
            data_type: f"value{index}"
            for index, data_type in enumerate(dict.fromkeys(types))
        }

        def build_struct_sql(feature: int) -> str:
            fields = (
                f"{quoted(columns[feature]) if data_type == types[feature] else f'CAST(NULL AS {data_type})'} AS {value_col}"
                for data_type, value_col in value_col_by_type.items()
            )
            return f"struct({feature} AS feature, {', '.join(fields)})"

        long_df = df.selectExpr(
            f"inline({array(map(build_struct_sql, range(len(columns))))})"
        )
        counts_df = long_df.groupBy(*long_df.columns).agg(
            count("*").alias("value_count")
        )
        return cls(
            counts_df, tuple(value_col_by_type[data_type] for data_type in types)
        )

    @property
    def order(self) -> list[str]:
        """The sort columns for a feature's values."""
        return list(dict.fromkeys(self.slots))

    @property
    def as_text(self) -> str:
        return (
            f"coalesce({', '.join(f'string({value_col})' for value_col in self.order)})"
        )

    def present(self) -> DataFrame:
        return self.table.filter(
            " OR ".join(f"{value_col} IS NOT NULL" for value_col in self.order)
        )

    def most_frequent(self, top_n: int) -> DataFrame:
        """Return the `top_n` most frequent non-null values per feature, breaking ties by the lower value.

        The result has `feature`, `place` (the rank), `category` (the value as a string) and `value_count`.
        """
        # Spark also applies a row_number limit before the shuffle, so a task shuffles at most `top_n` rows per feature.
        rank = row_number().over(
            Window.partitionBy("feature").orderBy(desc("value_count"), *self.order)
        )
        top_df = self.present().withColumn("place", rank).filter(f"place <= {top_n}")
        return top_df.selectExpr(
            "feature", "place", f"{self.as_text} AS category", "value_count"
        )
