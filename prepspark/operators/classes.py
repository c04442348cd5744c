"""Class distribution and imbalance metrics for a target column."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from prepspark.functions.rounding import ratio, ratio_sql
from prepspark.functions.sql import column
from prepspark.operators.skew import KeySalting
from prepspark.settings import BROADCAST_BYTES
from prepspark.sources.scratch import materialize

# Classes are imbalanced if the majority-to-minority size ratio exceeds this threshold.
IMBALANCE_THRESHOLD = 1.5
SIZE_COL = "_size"

_BYTES_PER_CLASS = 64


@dataclass(frozen=True)
class ClassBalance:
    """Class counts for a target column, along with its minority and majority classes.

    `groups` is a materialized table of target values, including null, with their row counts in `SIZE_COL`.
    Any number of classes is supported. Ties in size go to the lowest label.
    """

    target: str
    groups: DataFrame
    class_count: int
    row_count: int
    unlabelled: int
    smallest: int
    largest: int
    minority: Any
    majority: Any
    size_in_bytes: int

    @classmethod
    def measure(cls, df: DataFrame, target: str) -> ClassBalance:
        counts = materialize(
            df.groupBy(column(target).alias("label")).count(), "classes"
        )
        summary = counts.selectExpr(
            "count(label)",
            "coalesce(sum(count), 0)",
            "coalesce(sum(count) FILTER (WHERE label IS NULL), 0)",
            "coalesce(min(count) FILTER (WHERE label IS NOT NULL), 0)",
            "coalesce(max(count) FILTER (WHERE label IS NOT NULL), 0)",
            "(min(struct(count, label)) FILTER (WHERE label IS NOT NULL)).label",
            "(min(struct(-count, label)) FILTER (WHERE label IS NOT NULL)).label",
            f"coalesce(sum(octet_length(string(label)) + {_BYTES_PER_CLASS}), 0)",
        )
        return cls(target, counts.toDF(target, SIZE_COL), *summary.first())

    @property
    def sizes(self) -> DataFrame:
        return self.groups.filter(column(self.target).isNotNull())

    @property
    def imbalance_ratio(self) -> float | None:
        return ratio(self.largest, self.smallest, 2)

    @property
    def is_imbalanced(self) -> bool:
        return (self.imbalance_ratio or 0) > IMBALANCE_THRESHOLD

    def is_class(self, label: Any) -> Column:
        return column(self.target).eqNullSafe(
            lit(label).cast(self.groups.schema[0].dataType)
        )

    def attach(
        self, df: DataFrame, class_stats: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join per-class statistics to `df`, using a broadcast join if the classes fit and a salted join otherwise."""
        if self.size_in_bytes <= BROADCAST_BYTES.of(df.sparkSession):
            return df.join(broadcast(class_stats), self.target, how)
        return KeySalting.from_counts(self.groups, [self.target], SIZE_COL).join(
            df, class_stats, [self.target], how
        )

    def report(self) -> DataFrame:
        """Return each class's `label`, count, percentage and minority/majority flags, plus the overall imbalance."""
        return self.sizes.select(
            column(self.target).alias("label"),
            col(SIZE_COL).alias("class_count"),
            expr(
                f"double({ratio_sql(f'100 * {SIZE_COL}', f'{self.row_count}L', 2)}) AS class_pct"
            ),
            self.is_class(self.minority).alias("is_minority"),
            self.is_class(self.majority).alias("is_majority"),
            lit(self.imbalance_ratio).cast("double").alias("imbalance_ratio"),
            lit(self.is_imbalanced).alias("is_imbalanced"),
        )


def with_class_counts(df: DataFrame, reference_df: DataFrame, target: str) -> DataFrame:
    """Add `class_rows`, the number of rows in `reference_df` with the same class. Unlabelled rows form one group."""
    balance = ClassBalance.measure(reference_df, target)
    class_rows = when(column(target).isNull(), balance.unlabelled).otherwise(
        coalesce(SIZE_COL, lit(0))
    )
    return balance.attach(df, balance.sizes, "left").select(
        *map(column, df.columns), class_rows.alias("class_rows")
    )
