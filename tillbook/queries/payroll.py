"""Attendance and payroll queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import attendance
from tillbook.plans import payroll
from tillbook.queries.trial import create_export_folder, read_tables

_INPUT_TABLES = ("attendance_rows", "master_records")
_EMPLOYEE_DAY_COLUMNS = ("employee_id", "work_date", "policy")


def attendance_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed attendance for overtime-eligible staff, with each row's policy and state."""
    return _load_clean_attendance(spark, data_dir).select(
        "employee_id",
        "full_name",
        "organisation",
        "job_position",
        "policy",
        "work_date",
        "in_minute",
        "out_minute",
        "row_state",
    )


def weekday_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily overtime pay and meal allowance for Monday to Friday."""
    weekday_pay = _compute_daily_pay(spark, data_dir).filter(attendance.is_weekday())
    return weekday_pay.select(
        *_EMPLOYEE_DAY_COLUMNS, "out_minute", "next_day", "overtime", "meal"
    )


def weekend_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily overtime pay for Saturdays and Sundays."""
    weekend_pay = _compute_daily_pay(spark, data_dir).filter(~attendance.is_weekday())
    return weekend_pay.select(
        *_EMPLOYEE_DAY_COLUMNS, "in_minute", "out_minute", "overtime"
    )


def late_deductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes late and the deduction for each weekday check-in."""
    check_ins = _compute_daily_pay(spark, data_dir).filter(
        attendance.is_weekday() & F.isnotnull("in_minute")
    )
    return check_ins.select(
        *_EMPLOYEE_DAY_COLUMNS, "in_minute", "late_minutes", "deduction"
    )


def attendance_pay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workday with overtime pay or a deduction."""
    return attendance.build_attendance_detail(_compute_daily_pay(spark, data_dir))


def overtime_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and export policy-based pay and return the totals per employee."""
    attendance_rows, master_records = read_tables(spark, data_dir, *_INPUT_TABLES)
    return payroll.run_overtime_pay(
        attendance_rows, master_records, create_export_folder(spark)
    ).summary


def schedule_pay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workday with overtime pay or a deduction under the schedule-based rules."""
    cleaned = attendance.clean_scheduled_attendance(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )
    return attendance.build_attendance_detail(
        attendance.compute_daily_pay_by_schedule(cleaned)
    )


def schedule_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and export pay under the legacy schedule-based rules and return the totals."""
    attendance_rows, master_records = read_tables(spark, data_dir, *_INPUT_TABLES)
    return payroll.run_schedule_pay(
        attendance_rows, master_records, create_export_folder(spark)
    ).summary


def _load_clean_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.clean_attendance(*read_tables(spark, data_dir, *_INPUT_TABLES))


def _compute_daily_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return attendance.compute_daily_pay(_load_clean_attendance(spark, data_dir))
