"""Scalers and encoders fitted separately for any number of groups, such as uploads or daily batches.

Fitted statistics stay in DataFrames and are joined back to the rows, so nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from prepspark.functions import formulas
from prepspark.functions.sql import column
from prepspark.operators.ordering import POSITION, with_sorted_positions
from prepspark.operators.quantiles import compute_group_quartiles
from prepspark.operators.skew import KeySalting
from prepspark.sources.scratch import materialize

FITTED_STATISTICS = ("mean", "deviation", "minimum", "maximum", "q1", "median", "q3")


def group_statistics(
    values: DataFrame,
    group_cols: Sequence[str],
    salting: KeySalting,
    needs_quartiles: str,
) -> DataFrame:
    """Compute the `FITTED_STATISTICS` of `x` per group, with quartiles only for groups matching `needs_quartiles`."""
    moments = values.groupBy(*map(column, group_cols)).agg(
        expr(f"{formulas.mean('x')} AS mean"),
        expr("stddev_pop(x) AS deviation"),
        expr("min(x) AS minimum"),
        expr("max(x) AS maximum"),
    )
    return moments.join(
        compute_group_quartiles(values.filter(needs_quartiles), group_cols, salting),
        list(group_cols),
        "left",
    )


def scalers(x: str, prefix: str = "") -> dict[str, str]:
    """Return SQL that scales `x` for each strategy. `prefix` is prepended to the `FITTED_STATISTICS` column names."""
    mean, stddev, minimum, maximum, q1, median, q3 = (
        prefix + name for name in FITTED_STATISTICS
    )
    return {
        "standard_scaler": formulas.rescale(x, mean, stddev),
        "minmax_scaler": formulas.rescale(x, minimum, f"({maximum} - {minimum})"),
        "robust_scaler": formulas.rescale(x, median, f"({q3} - {q1})"),
        "log_transform": formulas.log_transform(x, minimum),
    }


def group_mappings(
    values: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    salting: KeySalting,
) -> DataFrame:
    """Materialize each group's categories with their `value_count`, sorted index (`code`) and frequency (`share`).

    `order_cols` together identify the category. A null in the last of them marks a missing value, which is
    still counted so that joins can detect it as a hot key, but gets no `code` or `share`.
    """
    keys = [column(name) for name in group_cols]
    is_not_null = column(order_cols[-1]).isNotNull()
    counts = materialize(
        values.groupBy(*keys, *map(column, order_cols)).agg(
            count("*").alias("value_count")
        ),
        "counts",
    )
    non_null = counts.filter(is_not_null)
    totals = non_null.groupBy(*keys).agg(F.sum("value_count").alias("total"))
    indexed = salting.join(
        with_sorted_positions(non_null, group_cols, order_cols, salting),
        totals,
        group_cols,
        salt=order_cols[-1],
    )
    encoded = indexed.withColumns(
        {"code": col(POSITION), "share": col("value_count") / col("total")}
    )
    mappings = encoded.drop(POSITION, "total").unionByName(
        counts.filter(~is_not_null), allowMissingColumns=True
    )
    return materialize(mappings, "mappings")
