"""Univariate feature selection by F score."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from prepspark.functions import formulas
from prepspark.functions.sql import quoted
from prepspark.operators.long_form import melt
from prepspark.operators.steps import FittedStage, Step

SCORE_DIGITS = 4
MIN_SELECTED_FEATURES = 5

# A fit is treated as perfect, up to rounding error, if its fraction of unexplained variance is below this.
_PERFECT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class SelectKBest(Step):
    """Keep the `k` highest-scoring features in their original order, and move the target to the end."""

    features: Sequence[str]
    scores: Sequence[float | None]
    k: int
    target: str

    @property
    def selected(self) -> list[str]:
        return [
            self.features[feature]
            for feature in select_top_k_features(self.scores, self.k)
        ]

    def ranking(self) -> list[dict[str, Any]]:
        return [
            {
                "column_name": name,
                "f_score": score,
                "place": rank,
                "selected": rank <= self.k,
            }
            for name, score, rank in zip(
                self.features, self.scores, places(self.scores)
            )
        ]

    def inputs(self) -> Sequence[str]:
        return self.selected

    def removes(self) -> Sequence[str]:
        selected = set(self.selected)
        return [name for name in self.features if name not in selected]

    def moves_last(self) -> Sequence[str]:
        return [self.target]

    def figures(self) -> dict[str, Any]:
        return {
            "k": self.k,
            "selected": self.selected,
            "scores": dict(zip(self.features, self.scores)),
        }


def default_k(column_count: int) -> int:
    """Return the default number of features to select. `column_count` includes the target."""
    return max(MIN_SELECTED_FEATURES, column_count // 2)


def anova_scores(
    values: DataFrame, group_cols: Sequence[str] = ("feature",)
) -> DataFrame:
    """Compute the one-way ANOVA `f_score` of `x` against the class labels `y` in each group.

    The score is infinite if `x` varies only between classes, and null if it is otherwise undefined.
    """
    class_stats = values.groupBy(*group_cols, "y").agg(
        expr("count(*) AS n"),
        expr(f"{formulas.mean('x')} AS mean"),
        expr("var_pop(x) * count(*) AS scatter"),
    )
    # Pool equal-sized classes using Spark's numerically stable variance. n rows have fewer than sqrt(2n)
    # distinct class sizes, so each group's collected list stays small even if every row is its own class.
    pooled_stats = class_stats.groupBy(*group_cols, "n").agg(
        expr("count(*) AS classes"),
        expr(f"{formulas.mean('mean')} AS mean"),
        expr("var_pop(mean) * count(*) * n AS between"),
        expr("sum(scatter) AS within"),
    )
    totals = pooled_stats.groupBy(*group_cols).agg(
        expr("sum(classes) AS classes"),
        expr("sum(classes * n) AS size"),
        expr(
            f"{formulas.clip('(sum(classes * n * mean) / sum(classes * n))', 'min(mean)', 'max(mean)')} AS centre"
        ),
        expr("sum(between) AS between"),
        expr("sum(within) AS within"),
        expr("collect_list(struct(classes * n AS size, mean)) AS pools"),
    )
    ss_between_sql = "aggregate(array_sort(pools), between, (total, pool) -> total + pool.size * pow(pool.mean - centre, 2))"
    score_sql = f"""CASE
        WHEN classes < 2 OR size = classes THEN NULL
        WHEN within = 0 THEN IF(between > 0, double('Infinity'), NULL)
        ELSE round((between / (classes - 1)) / (within / (size - classes)), {SCORE_DIGITS})
    END"""
    return totals.withColumn("between", expr(ss_between_sql)).selectExpr(
        *group_cols, "size AS row_count", f"{score_sql} AS f_score"
    )


def regression_scores(
    values: DataFrame, group_cols: Sequence[str] = ("feature",)
) -> DataFrame:
    """Compute the `f_score` of a linear regression of `y` on `x` in each group: r^2 / (1 - r^2) * (n - 2).

    The score is 0 with fewer than three rows or if either variable is constant, and infinite for a perfect fit.
    """
    r = "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))"
    fit_stats = values.groupBy(*group_cols).agg(
        expr("regr_count(y, x) AS row_count"), expr(f"pow({r}, 2) AS explained")
    )
    score_sql = f"""CASE
        WHEN row_count < 3 OR explained IS NULL THEN 0D
        WHEN 1 - explained < {_PERFECT_FIT_TOLERANCE}D THEN double('Infinity')
        ELSE round(explained / (1 - explained) * (row_count - 2), {SCORE_DIGITS})
    END"""
    return fit_stats.selectExpr(*group_cols, "row_count", f"{score_sql} AS f_score")


def collect_scores(
    scores: DataFrame, num_features: int, regression: bool = False
) -> list[float | None]:
    """Collect the scores of the melted features in order, including features that had no rows."""
    scores_by_feature = dict(scores.select("feature", "f_score").collect())
    return [
        scores_by_feature.get(feature, 0.0 if regression else None)
        for feature in range(num_features)
    ]


def places(scores: Sequence[float | None]) -> list[int]:
    """Return each feature's 1-based rank by descending score. Undefined scores rank last; the later feature wins ties."""
    sorted_features = sorted(
        range(len(scores)),
        key=lambda feature: -1 if scores[feature] is None else scores[feature],
    )
    ranks_by_feature = {
        feature: rank for rank, feature in enumerate(reversed(sorted_features), 1)
    }
    return [ranks_by_feature[feature] for feature in range(len(scores))]


def select_top_k_features(scores: Sequence[float | None], k: int) -> list[int]:
    return [feature for feature, rank in enumerate(places(scores)) if rank <= k]


def fit_selection(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    k: int | None = None,
    regression: bool = False,
) -> FittedStage:
    """Fit `SelectKBest` in one scan, scoring each feature on the rows where both it and the target are present."""
    labelled_df = df.filter(f"{quoted(target)} IS NOT NULL")
    values = melt(labelled_df, features, f"{quoted(target)} AS y")
    scores = collect_scores(
        (regression_scores if regression else anova_scores)(values),
        len(features),
        regression,
    )
    k = min(len(features), k or default_k(len(features) + 1))
    return FittedStage(
        "dimensionality",
        (SelectKBest(None, "select_k_best", list(features), scores, k, target),),
    )
