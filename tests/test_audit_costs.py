"""Tests that collecting per-step audit metrics does not slow down writes."""

from __future__ import annotations

from prepspark.functions.families import nullify_non_finite
from prepspark.operators.imputation import Fill
from prepspark.operators.outliers import Clip, FilterWithinBounds
from prepspark.operators.scaling import StandardScale
from prepspark.operators.steps import FittedStage
from prepspark.plans.audit import audit_stages
from prepspark.sources.scratch import materialize

JIT_METHOD_SIZE_LIMIT = 8_000


def test_codegen_for_many_steps_on_narrow_table_stays_within_jit_limit(spark):
    names = [f"x{i}" for i in range(10)]
    column_exprs = (f"IF(id = 0, NULL, double(id)) AS {name}" for name in names)
    source_df = materialize(
        spark.range(10).selectExpr("id", "double(id) AS y", *column_exprs), "narrow"
    )
    df = nullify_non_finite(nullify_non_finite(source_df).filter("y IS NOT NULL"))
    clip_steps = (Clip(name, "winsorize", 2.0, 8.0) for name in names[1:])
    stages = [
        FittedStage(
            "imputation", tuple(Fill(name, "mean", 5.0, "double") for name in names)
        ),
        FittedStage(
            "outlier",
            (FilterWithinBounds(names[0], "drop_rows", 2.0, 8.0), *clip_steps),
        ),
        FittedStage(
            "transformation",
            tuple(StandardScale(name, "standard_scaler", 5.0, 2.0) for name in names),
        ),
    ]
    written_values, method_sizes = [], []

    def sink(output_df) -> None:
        written_values.extend(row.x0 for row in output_df.collect())
        plan = output_df._jdf.queryExecution().executedPlan()
        codegen_stages = (
            spark._jvm.org.apache.spark.sql.execution.debug.package.codegenStringSeq(
                plan
            )
        )
        method_sizes.extend(
            codegen_stages.apply(i)._3().maxMethodCodeSize()
            for i in range(codegen_stages.size())
        )

    shape, counts = audit_stages(df, stages, sink)

    assert sorted(written_values) == [-1.5, -1.0, -0.5, 0.0, 0.0, 0.5, 1.0, 1.5]
    assert (shape.row_count, shape.missing_cells) == (10, 10)
    assert [stage.affected for stage in counts] == [[1] * 10, [2] + [0] * 9, [8] * 10]
    assert max(method_sizes) <= JIT_METHOD_SIZE_LIMIT
    # No generated method spans all stages, so method size doesn't grow with plan length.
    assert len(method_sizes) > len(stages)
