"""Run a batch of uploads, each through its own sequence of stages.

In pass n (the `turn` column), every upload runs its n-th transform stage, so the number of Spark jobs doesn't
depend on the number of uploads. Each stage uses statistics computed on the previous stage's output. An upload with
no remaining stages stays in the tables of its last pass and isn't rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from prepspark.functions.requests import COLUMN_STRATEGIES
from prepspark.plans.rules import Rules
from prepspark.session import run_concurrently
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_empty_table
from prepspark.uploads.balancing import balance_stage
from prepspark.uploads.datasets import UPLOAD_KEYS, UploadTables
from prepspark.uploads.layouts import COPY_KEYS, LAYOUT_COLUMNS, StageResult
from prepspark.uploads.profile import compute_column_stats
from prepspark.uploads.reduction import reduce_dimensions
from prepspark.uploads.treatment import UploadPreprocessor, treat_columns

TRANSFORM_STAGES = "array_remove(stages, 'profiling')"
_OUTCOME_SCHEMA = (
    "upload_id BIGINT, strategy STRING, skip_reason STRING, warnings ARRAY<STRING>"
)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


@dataclass
class UploadRun:
    """The plans and per-pass results of a run over a batch of uploads.

    `plans` holds each upload's `stages`, `is_classification` and `is_regression`. `tables[n]` and `figures[n]` hold
    the output and column statistics of the uploads processed in pass n; pass 0 is the input.
    """

    plans: DataFrame
    tables: list[UploadTables] = field(default_factory=list)
    figures: list[DataFrame] = field(default_factory=list)
    outcomes: list[DataFrame] = field(default_factory=list)
    treatments: list[UploadPreprocessor] = field(default_factory=list)

    @classmethod
    def of(
        cls,
        input_tables: UploadTables,
        column_stats: DataFrame,
        plans: DataFrame,
        chosen: DataFrame,
        rules: Rules,
        seed: int,
    ) -> UploadRun:
        """Run the plans on profiled tables. `chosen` holds user-selected steps; stages without any fall back to `rules`."""
        spark = plans.sparkSession
        run = cls(
            plans,
            [input_tables],
            [column_stats],
            [create_empty_table(spark, f"{_OUTCOME_SCHEMA}, stage STRING")],
        )
        schedule = plans.selectExpr(
            "*", f"posexplode({TRANSFORM_STAGES}) AS (turn, stage)"
        ).drop("stages")
        for pass_index, stages in sorted(
            schedule.groupBy("turn").agg(collect_set("stage")).collect()
        ):
            run._take_turn(
                schedule.filter(col("turn") == pass_index),
                set(stages),
                chosen,
                rules,
                seed,
            )
        return run

    def by_turn(self, tables: Iterable[DataFrame]) -> DataFrame:
        return union_tables(
            table.withColumn("turn", lit(pass_index))
            for pass_index, table in enumerate(tables)
        )

    def final(self, tables: Iterable[DataFrame]) -> DataFrame:
        """Given one table per pass, return the rows from each upload's last pass.

        Passes in which no upload finishes aren't read. If all uploads finish in the same transform pass, its table
        needs no further filtering.
        """
        rows = self.by_turn(tables).filter(col("turn").isin(self._last_turns))
        if len(self._last_turns) > 1 or 0 in self._last_turns:
            last_passes = self.plans.selectExpr(
                "upload_id", f"size({TRANSFORM_STAGES}) AS turn"
            )
            rows = self.tables[0].spread.join(
                rows, last_passes, ["upload_id", "turn"], "left_semi"
            )
        return rows.drop("turn")

    @cached_property
    def _last_turns(self) -> list[int]:
        return self.plans.selectExpr(f"collect_set(size({TRANSFORM_STAGES}))").first()[
            0
        ]

    def _take_turn(
        self,
        scheduled_uploads: DataFrame,
        stages: set[str],
        chosen: DataFrame,
        rules: Rules,
        seed: int,
    ) -> None:
        spark = scheduled_uploads.sparkSession
        tables = self.tables[-1]
        column_stats = self.figures[-1]
        stage_handlers: list[tuple[Collection[str], Callable[..., StageResult]]] = [
            (COLUMN_STRATEGIES, partial(treat_columns, chosen=chosen, stages=stages)),
            (["dimensionality"], reduce_dimensions),
            (["sampling"], partial(balance_stage, seed=seed)),
        ]
        stage_calls = (
            partial(
                handler,
                tables,
                column_stats,
                scheduled_uploads.filter(col("stage").isin(*stage_names)),
                rules=rules,
            )
            for stage_names, handler in stage_handlers
            if stages.intersection(stage_names)
        )
        results = run_concurrently(spark, *stage_calls)
        reported_outcomes = union_tables(
            [
                create_empty_table(spark, _OUTCOME_SCHEMA),
                *(result.outcomes for result in results),
            ]
        )
        outcomes = (
            scheduled_uploads.select("upload_id", "stage")
            .join(reported_outcomes.drop("stage"), UPLOAD_KEYS, "left")
            .selectExpr(
                "upload_id",
                "stage",
                "IF(skip_reason IS NULL, strategy, NULL) AS strategy",
                "coalesce(skip_reason, IF(strategy IS NULL, 'No column is left', NULL)) AS skip_reason",
                "warnings",
            )
        )
        self.outcomes.append(materialize(outcomes, "outcomes"))
        skipped_uploads = (
            self.outcomes[-1].filter("skip_reason IS NOT NULL").select(*UPLOAD_KEYS)
        )
        # The next pass reads these rows repeatedly, so materialize them as one table to make each read a single scan.
        parts = [
            tables.among(tables.rows, skipped_uploads),
            *(result.rows for result in results),
        ]
        rows = materialize(
            union_tables(part.select(*COPY_KEYS, "fields") for part in parts), "rows"
        )
        layout = union_tables(
            [
                column_stats.join(skipped_uploads, UPLOAD_KEYS, "left_semi").select(
                    LAYOUT_COLUMNS
                ),
                *(result.layout for result in results),
            ]
        )
        self.tables.append(
            UploadTables(rows, layout, tables.spread, tables.few_uploads)
        )
        self.figures.append(compute_column_stats(self.tables[-1]))
        self.treatments += [
            result for result in results if isinstance(result, UploadPreprocessor)
        ]
