"""Checkpoint each stage's output so that a restarted run resumes after the last completed stage."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from prepspark.errors import InputError, PlanError
from prepspark.functions.families import nullify_non_finite
from prepspark.functions.sql import quoted
from prepspark.operators.statistics import TableStats
from prepspark.plans.jobs import PREPARATION
from prepspark.plans.plan import Plan
from prepspark.plans.preparation import Preparation
from prepspark.plans.runner import COMPLETED, SKIPPED
from prepspark.plans.stages import run_stage, resolve_plan
from prepspark.sources import files
from prepspark.sources.outputs import DATASET, Output, Version


@dataclass(frozen=True)
class StageEvent:
    """A stage lifecycle event. `kind` is "start", "written" (stored but not yet published), "done" or "error"."""

    attempt: int
    stage: str
    kind: str
    at: str
    message: str | None = None


@dataclass(frozen=True)
class StageCheckpoint:
    """A completed stage's output and the attempt that produced it."""

    stage: str
    attempt: int
    status: str
    row_count: int
    data: DataFrame
    version: Version


class ResumableRun:
    """A run checkpointed in a job directory. `listener` receives every event and can abort the run by raising."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        listener: Callable[[StageEvent], None] | None = None,
    ):
        self.spark = spark
        self.job_dir = job_dir
        self.listener = listener

    def run(self, df: DataFrame, plan: Plan) -> list[StageCheckpoint]:
        """Run the stages that have no checkpoint yet. Rerunning a completed job is idempotent."""
        current_df = nullify_non_finite(df)
        plan = self._settled(TableStats(current_df, plan.exact), plan)
        attempt = max((event.attempt for event in self.events()), default=0) + 1
        checkpoints = []
        for stage_no, stage in enumerate(plan.stages, 1):
            output = Output(self.spark, f"{self.job_dir}/stages/{stage_no}-{stage}")
            version = output.newest() or self._run_stage(
                output, stage, current_df, plan, attempt
            )
            status = version.read_records("status")[0]
            current_df = (
                version.read_table(DATASET) if version.holds(DATASET) else current_df
            )
            checkpoints.append(
                StageCheckpoint(
                    stage,
                    status["attempt"],
                    status["status"],
                    status["row_count"],
                    current_df,
                    version,
                )
            )
        return checkpoints

    def preparation(self, checkpoints: list[StageCheckpoint]) -> Preparation:
        """Combine the checkpointed stages into one preparation, regardless of which attempt fitted each."""
        preparations = [
            Preparation.load(self.spark, checkpoint.version.path(PREPARATION))
            for checkpoint in checkpoints
        ]
        return Preparation(
            preparations[0].input_schema,
            tuple(prep.stages[0] for prep in preparations),
            preparations[0].target,
        )

    def events(self) -> list[StageEvent]:
        events_dir = f"{self.job_dir}/events"
        filenames = files.list_names(self.spark, events_dir)
        return [
            StageEvent(**record)
            for name in filenames
            for record in files.read_records(self.spark, f"{events_dir}/{name}")
        ]

    def _settled(self, stats: TableStats, plan: Plan) -> Plan:
        """Return the plan as resolved and saved by the first attempt.

        Raises if the plan or input has changed, since the existing checkpoints would be incompatible.
        """
        output = Output(self.spark, f"{self.job_dir}/plan")
        requested = {"plan": plan.to_json(), "input": _compute_fingerprint(stats.df)}
        if output.newest() is None:
            resolved_plan = resolve_plan(stats, plan)
            with output.publish() as version:
                version.write_records(
                    "plans", [{**requested, "settled": resolved_plan.to_json()}]
                )
        stored = output.current().read_records("plans")[0]
        if stored["plan"] != requested["plan"]:
            raise PlanError(f"{self.job_dir} holds the run of another plan")
        if stored["input"] != requested["input"]:
            raise InputError(f"{self.job_dir} holds the run of another table")
        return Plan.from_json(stored["settled"])

    def _run_stage(
        self, output: Output, stage: str, df: DataFrame, plan: Plan, attempt: int
    ) -> Version:
        try:
            self._record(attempt, stage, "start")
            outcome = run_stage(stage, TableStats(df, plan.exact), plan)
            with output.publish() as version:
                if outcome.fitted.steps:
                    df = version.write_table(DATASET, outcome.after.df)
                preparation = Preparation(
                    outcome.before.df.schema, (outcome.fitted,), plan.target
                )
                preparation.save(self.spark, version.path(PREPARATION))
                self._record(attempt, stage, "written")
                status = {
                    "status": SKIPPED if outcome.skip_reason else COMPLETED,
                    "reason": outcome.skip_reason,
                }
                version.write_records(
                    "status", [{"attempt": attempt, **status, "row_count": df.count()}]
                )
        except Exception as error:
            self._record(attempt, stage, "error", str(error))
            raise
        self._record(attempt, stage, "done")
        return version

    def _record(
        self, attempt: int, stage: str, event_type: str, message: str | None = None
    ) -> None:
        event = StageEvent(
            attempt, stage, event_type, datetime.now(UTC).isoformat(), message
        )
        events_dir = f"{self.job_dir}/events"
        event_no = len(files.list_names(self.spark, events_dir))
        files.write_records(
            self.spark, f"{events_dir}/{event_no:06d}.json", [asdict(event)]
        )
        if self.listener:
            self.listener(event)


def _compute_fingerprint(df: DataFrame) -> str:
    """Compute a fingerprint from the schema, row count and an order-independent row checksum in a single scan."""
    # Cast columns containing maps to strings because Spark can't hash maps.
    hash_inputs = (
        f"string({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in df.dtypes
    )
    row_count, checksum = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(38)))"
    ).first()
    return f"{df.schema.simpleString()}, {row_count} rows, checksum {checksum}"
