"""Generate a human-readable Markdown report for a run."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql.functions import desc

from prepspark.operators.profile import TableProfile
from prepspark.plans.audit import TableShape
from prepspark.plans.runner import COMPLETED, Run, StageReport

Sections = dict[str, str]

_STAGE_TITLES = {
    "imputation": "Missing values",
    "outlier": "Outliers",
    "encoding": "Encoding",
    "transformation": "Scaling",
    "dimensionality": "Dimensions",
    "sampling": "Class balance",
}
_MAX_LISTED_CLASSES = 50
_PROFILE_FIELDS = (
    "column_name",
    "data_type",
    "missing_count",
    "missing_pct",
    "distinct_count",
    "target_kind",
)
_NUMERIC_FIELDS = (
    "column_name",
    "mean_value",
    "median_value",
    "std_value",
    "min_value",
    "max_value",
    "skewness",
)


def build_run_sections(
    run: Run, source: str, scores: Sequence[Mapping[str, Any]], warnings: Sequence[str]
) -> Sections:
    """Build the report sections, keyed by title. `scores` contains the rows returned by `score_run`."""
    reports = {report.stage: report for report in run.reports}
    return {
        "Overview": _format_overview(run, source, scores[-1]),
        "Profile": (
            _format_profile(run.profile)
            if run.profile
            else "The plan has no profiling stage."
        ),
        **{
            title: _format_stage(reports.get(stage))
            for stage, title in _STAGE_TITLES.items()
        },
        "Final dataset": f"{_format_shape(run.final_shape)}.\n\nColumns: {_format_cell(run.data.columns)}",
        "Quality score": _table(
            scores, ("dimension", "score_before", "score_after", "improvement")
        ),
        "Errors and warnings": _format_messages([], warnings),
    }


def build_failure_sections(
    source: str, objective: str, errors: Sequence[str]
) -> Sections:
    overview_lines = [
        f"Input: {_format_cell(source)}",
        f"Objective: {_format_cell(objective)}",
        "The job failed and wrote no dataset.",
    ]
    return {
        "Overview": _format_bullets(overview_lines),
        "Errors and warnings": _format_messages(errors, []),
    }


def render_report(sections: Sections) -> str:
    return "# Preparation report\n" + "".join(
        f"\n## {title}\n\n{body}\n" for title, body in sections.items()
    )


def _format_overview(run: Run, source: str, total_score: Mapping[str, Any]) -> str:
    final_shape = run.final_shape
    issue_counts = {
        "gaps": final_shape.missing_cells,
        "text columns": final_shape.text_count,
    }
    remaining_issues = " and ".join(
        f"{count:,} {issue}" for issue, count in issue_counts.items() if count
    )
    return _format_bullets(
        [
            f"Input: {_format_cell(source)}, {_format_shape(run.input_shape)}",
            f"Objective: {_format_cell(run.plan.objective or 'not given')}",
            f"Target: {_format_cell(run.plan.target or 'none')}",
            f"Stages, in order: {', '.join(f'{report.stage} ({report.status})' for report in run.reports) or 'none'}",
            f"Result: {_format_shape(final_shape)}",
            f"Quality before: {total_score['score_before']} of 100 ({total_score['grade_before']})",
            f"Quality after: {total_score['score_after']} of 100 ({total_score['grade_after']})",
            f"Left to handle before training: {remaining_issues or 'nothing'}",
        ]
    )


def _format_profile(profile: TableProfile) -> str:
    records = profile.records()
    duplicate_summary = (
        f"{profile.duplicate_rows:,} of {profile.row_count:,} rows repeat another."
    )
    parts = [duplicate_summary, _table(records, _PROFILE_FIELDS)]
    if numeric_records := [record for record in records if "mean_value" in record]:
        parts.append(_table(numeric_records, (*_NUMERIC_FIELDS, "outlier_count")))
    return "\n\n".join(parts)


def _format_stage(report: StageReport | None) -> str:
    if report is None:
        return "Not part of this run."
    before = report.counts.before
    after = report.counts.after
    if report.status == COMPLETED:
        shape_change = f"{before.row_count:,} x {before.column_count} became {after.row_count:,} x {after.column_count}"
        parts = [f"Completed: {shape_change}."]
    else:
        parts = [f"Skipped. {report.skip_reason}."]
    if balance := report.outcome.balance:
        parts.append(
            f"The largest class of {_format_cell(balance.target)} was {balance.imbalance_ratio} times the smallest."
        )
        top_classes = (
            balance.report()
            .orderBy(desc("class_count"), "label")
            .take(_MAX_LISTED_CLASSES)
        )
        parts.append(_table(top_classes, ("label", "class_count", "class_pct")))
        if balance.class_count > len(top_classes):
            parts.append(
                f"The table class_balance has all {balance.class_count:,} classes."
            )
    if actions := report.actions():
        parts.append(
            _table(
                actions,
                ("column_name", "strategy", "figures", "affected", "rows_after"),
            )
        )
    return "\n\n".join(parts)


def _format_shape(shape: TableShape) -> str:
    type_summary = f"{shape.numeric_count} numeric, {shape.text_count} text"
    return f"{shape.row_count:,} rows and {shape.column_count} columns ({type_summary}) with {shape.missing_cells:,} gaps"


def _format_messages(errors: Sequence[str], warnings: Sequence[str]) -> str:
    lines = [f"Error: {_format_cell(error)}" for error in errors] + [
        f"Warning: {_format_cell(warning)}" for warning in warnings
    ]
    return _format_bullets(lines) if lines else "None."


def _format_bullets(lines: Iterable[str]) -> str:
    return "\n".join(f"- {line}" for line in lines)


def _table(records: Iterable[Mapping[str, Any]], columns: Sequence[str]) -> str:
    header = [[name.replace("_", " ") for name in columns], ["---"] * len(columns)]
    rows = header + [
        [_format_cell(record[name]) for name in columns] for record in records
    ]
    return "\n".join(f"| {' | '.join(row)} |" for row in rows)


def _format_cell(value: Any) -> str:
    """Format a value on a single line, escaping special characters to prevent markup injection from the data."""
    if value is None:
        return ""
    if isinstance(value, Mapping):
        return "; ".join(
            f"{_format_cell(name)}: {_format_cell(entry)}"
            for name, entry in value.items()
        )
    if isinstance(value, (list, tuple)):
        return ", ".join(map(_format_cell, value))
    if isinstance(value, float):
        return f"{value:.10g}"
    return re.sub(r"([\\|<>\[\]`*])", r"\\\1", " ".join(str(value).splitlines()))
