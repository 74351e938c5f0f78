"""Pay runs: compute daily pay details and per-employee summaries from the time clock export."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.config import (
    EXEMPT_POSITIONS,
    PAY_POLICIES,
    SCHEDULE_EXEMPT_POSITIONS,
    PayPolicy,
)
from tillbook.operators import attendance
from tillbook.session import submit_in_background
from tillbook.sources.exports import export_report
from tillbook.sources.scratch import materialize


class PayRun(NamedTuple):
    """Pay run results and the paths of ``pay_detail``, ``pay_summary`` and ``pay_quarantine``."""

    detail: DataFrame
    summary: DataFrame
    paths: Mapping[str, str]


def run_overtime_pay(
    rows: DataFrame,
    masters: DataFrame,
    folder: str,
    policies: Mapping[str, PayPolicy] = PAY_POLICIES,
    exempt_positions: Iterable[str] = EXEMPT_POSITIONS,
) -> PayRun:
    """Compute and export pay using each organisation's policy. Malformed rows are quarantined."""
    cleaned_attendance = attendance.clean_attendance(
        rows, masters, policies, exempt_positions
    )
    group_cols = ["employee_id", "full_name", "organisation"]
    return _export_pay_run(
        cleaned_attendance,
        attendance.compute_daily_pay(cleaned_attendance),
        group_cols,
        folder,
    )


def run_schedule_pay(
    rows: DataFrame,
    masters: DataFrame,
    folder: str,
    exempt_positions: Iterable[str] = SCHEDULE_EXEMPT_POSITIONS,
) -> PayRun:
    """Compute and export pay under the legacy rules, which use each row's own schedule."""
    cleaned_attendance = attendance.clean_scheduled_attendance(
        rows, masters, exempt_positions
    )
    group_cols = ["employee_id", "full_name"]
    return _export_pay_run(
        cleaned_attendance,
        attendance.compute_daily_pay_by_schedule(cleaned_attendance),
        group_cols,
        folder,
    )


def _export_pay_run(
    cleaned_attendance: DataFrame,
    daily_pay: DataFrame,
    group_cols: Sequence[str],
    folder: str,
) -> PayRun:
    futures = {}

    def submit_export(name: str, rows: DataFrame, *sort_by: str) -> None:
        futures[name] = submit_in_background(
            rows.sparkSession, export_report, rows, folder, name, sort_by
        )

    submit_export(
        "pay_quarantine", attendance.get_malformed_attendance(cleaned_attendance)
    )
    detail = materialize(attendance.build_attendance_detail(daily_pay))
    submit_export("pay_detail", detail, "employee_id", "work_date")
    summary = attendance.summarize_attendance(detail, group_cols)
    submit_export("pay_summary", summary, *group_cols)
    return PayRun(
        detail, summary, {name: future.result() for name, future in futures.items()}
    )
