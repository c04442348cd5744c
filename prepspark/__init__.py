"""Prepare tables for model training on Spark: profile, impute, handle outliers, encode, scale, reduce and balance."""

from prepspark.errors import ConvergenceError, InputError, PlanError, PreparationError
from prepspark.plans.jobs import (
    load_csv,
    prepare_csv,
    prepare_table,
    profile_job,
    replay,
)
from prepspark.plans.plan import AUTO, Plan
from prepspark.plans.preparation import Preparation
from prepspark.plans.resume import ResumableRun
from prepspark.plans.rules import Rules
from prepspark.plans.runner import run_plan
from prepspark.session import build_session
from prepspark.sources.outputs import Output
from prepspark.sources.scratch import scratch_space
from prepspark.uploads.prepare import prepare_uploads, prepare_uploads_by_rule

__all__ = [
    "AUTO",
    "ConvergenceError",
    "InputError",
    "Output",
    "Plan",
    "PlanError",
    "Preparation",
    "PreparationError",
    "ResumableRun",
    "Rules",
    "build_session",
    "load_csv",
    "prepare_csv",
    "prepare_table",
    "prepare_uploads",
    "prepare_uploads_by_rule",
    "profile_job",
    "replay",
    "run_plan",
    "scratch_space",
]
