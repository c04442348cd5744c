"""Synthetic minority oversampling (Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, get, size, sort_array, struct

from prepspark.functions.draws import DEFAULT_SEED, random_fraction, random_index
from prepspark.functions.families import all_not_null
from prepspark.functions.sql import column, quoted, vector
from prepspark.operators.classes import SIZE_COL, ClassBalance
from prepspark.operators.neighbours import nearest_neighbours
from prepspark.operators.sampling import REPEAT_COUNT, sample_with_replacement
from prepspark.operators.skew import (
    COPY_NO,
    FIRST_COPY,
    explode_copy_chunks,
    split_into_copy_chunks,
    repartition_copy_chunks,
)
from prepspark.session import run_concurrently
from prepspark.sources.scratch import materialize

# Lineage columns for synthetic rows, both null for original rows. A synthetic row inherits its base row's key.
NEIGHBOUR = "_neighbour"
INTERPOLATION_FACTOR = "_gap"

_MAX_LISTED_CLASSES = 20


@dataclass(frozen=True)
class SmoteResult:
    """The original and synthetic `rows`, plus each class's `label`, `count_before` and `count_after`."""

    rows: DataFrame
    classes: DataFrame
    largest: int

    def warnings(self) -> list[str]:
        """Return warnings for classes with too few complete rows to interpolate, summarising any beyond the limit."""
        undersized_df = self.classes.filter(col("count_after") < self.largest)
        labels = [
            row.label
            for row in undersized_df.orderBy("label").take(_MAX_LISTED_CLASSES)
        ]
        messages = [
            f"Class {label!r} has under two complete rows and got no synthetic ones"
            for label in labels
        ]
        unlisted_count = (
            undersized_df.count() - len(labels)
            if len(labels) == _MAX_LISTED_CLASSES
            else 0
        )
        return messages + [
            f"The same holds for {unlisted_count:,} more classes"
        ] * bool(unlisted_count)


def find_class_neighbours(
    df: DataFrame, features: Sequence[str], target: str, key: str
) -> DataFrame:
    """Find each row's nearest neighbours within its class. Features must not contain missing values.

    Returns the columns `id`, `label` (the class), `place` (the neighbour's rank), `neighbour_id` and `distance`.
    """
    return nearest_neighbours(
        materialize(
            _select_points(df, features, target, key, "true AS wanted"), "points"
        )
    )


def smote(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    seed: int = DEFAULT_SEED,
) -> SmoteResult:
    """Oversample every class to the size of the majority class. `key` must be a unique integer column.

    Each synthetic row is interpolated between a uniformly sampled base row and one of its five nearest
    same-class neighbours, using a uniform random `INTERPOLATION_FACTOR`. Non-feature columns are copied from
    the base row. Rows with a null feature are kept and count towards their class size, but are never used as
    a base row or neighbour. Features are cast to double.
    """
    spark = df.sparkSession
    df = df.selectExpr(
        *(
            f"double({quoted(c)}) AS {quoted(c)}" if c in features else quoted(c)
            for c in df.columns
        )
    )
    candidates_df = df.filter(all_not_null([*features, target]))
    input_balance, candidate_balance = run_concurrently(
        spark,
        lambda: ClassBalance.measure(df, target),
        lambda: ClassBalance.measure(candidates_df, target),
    )
    eligible_classes_df = candidate_balance.sizes.filter(col(SIZE_COL) > 1)
    classes_df = input_balance.sizes.withColumnRenamed(SIZE_COL, "_before").join(
        eligible_classes_df, target, "left"
    )
    classes_df = classes_df.withColumn(
        "_draws", expr(f"IF({SIZE_COL} IS NULL, 0, {input_balance.largest}L - _before)")
    )
    quotas_df = classes_df.filter("_draws > 0").drop("_before")
    result_df = df.selectExpr(
        "*", f"bigint(NULL) AS {NEIGHBOUR}", f"double(NULL) AS {INTERPOLATION_FACTOR}"
    )
    if input_balance.smallest < input_balance.largest and candidate_balance.largest > 1:
        candidates_df = candidate_balance.attach(candidates_df, quotas_df, "left_semi")
        sampled_df = sample_with_replacement(
            candidates_df, [target], key, quotas_df, seed
        ).select(column(key), REPEAT_COUNT)
        passthrough_expr = f"struct({', '.join(quoted(name) for name in df.columns if name not in features)}) AS row"
        synthetic_df = generate_synthetic_points(
            _select_points(
                candidates_df.join(sampled_df, key, "left"),
                features,
                target,
                key,
                REPEAT_COUNT,
                passthrough_expr,
            ),
            seed,
        )
        feature_exprs = (
            f"vector[{index}] AS {quoted(name)}" for index, name in enumerate(features)
        )
        result_df = result_df.unionByName(
            synthetic_df.selectExpr(
                "row.*", *feature_exprs, NEIGHBOUR, INTERPOLATION_FACTOR
            )
        )
    count_exprs = [
        f"{quoted(target)} AS label",
        "_before AS count_before",
        "_before + _draws AS count_after",
    ]
    return SmoteResult(
        result_df, classes_df.selectExpr(*count_exprs), input_balance.largest
    )


def generate_synthetic_points(points_df: DataFrame, seed: int) -> DataFrame:
    """Generate `REPEAT_COUNT` synthetic points from each input point.

    Each `vector` is interpolated by `INTERPOLATION_FACTOR` towards a `NEIGHBOUR` with the same `label`. IDs must be
    unique within a label, and other columns are passed through. Neighbours are only computed for sampled points.
    """
    points_df = materialize(points_df, "donors")
    point_keys = ["label", "id"]
    pairs_df = nearest_neighbours(
        points_df.selectExpr(
            *point_keys, "vector", f"{REPEAT_COUNT} IS NOT NULL AS wanted"
        )
    )
    chunks_df = split_into_copy_chunks(points_df, REPEAT_COUNT)
    chunk_keys = [*point_keys, FIRST_COPY]
    pairs_df = pairs_df.join(chunks_df.select(chunk_keys), point_keys)
    # A large group of duplicate points shares the same few neighbours. At distance 0, look up the point's
    # own (identical) vector instead, so that those neighbours don't become hot join keys.
    keyed_pairs_df = pairs_df.withColumn(
        "source", expr("IF(distance = 0, id, neighbour_id)")
    )
    neighbours_df = keyed_pairs_df.join(
        points_df.selectExpr("label", "id AS source", "vector"), ["label", "source"]
    )
    choices_expr = sort_array(
        collect_list(struct("place", "neighbour_id", "vector"))
    ).alias("choices")
    choices_df = (
        repartition_copy_chunks(neighbours_df, point_keys)
        .groupBy(*chunk_keys)
        .agg(choices_expr)
    )
    base_df = explode_copy_chunks(
        repartition_copy_chunks(chunks_df, point_keys).join(choices_df, chunk_keys),
        REPEAT_COUNT,
    )
    neighbour_index = random_index(
        size("choices"), seed, "neighbour", *point_keys, COPY_NO
    ).cast("int")
    sampled_df = base_df.withColumns(
        {
            "chosen": get("choices", neighbour_index),
            INTERPOLATION_FACTOR: random_fraction(seed, "gap", *point_keys, COPY_NO),
        }
    )
    interpolated = expr(
        f"zip_with(vector, chosen.vector, (own, other) -> own + {INTERPOLATION_FACTOR} * (other - own))"
    )
    return sampled_df.withColumns(
        {"vector": interpolated, NEIGHBOUR: col("chosen.neighbour_id")}
    ).drop("choices", "chosen")


def _select_points(
    df: DataFrame, features: Sequence[str], target: str, key: str, *extra_exprs: str
) -> DataFrame:
    point_exprs = [
        f"bigint({quoted(key)}) AS id",
        f"{quoted(target)} AS label",
        f"{vector(features)} AS vector",
    ]
    return df.selectExpr(*point_exprs, *extra_exprs)
