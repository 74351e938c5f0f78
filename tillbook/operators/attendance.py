"""Compute overtime pay, meal allowances and late deductions from the time clock export.

Times of day are whole minutes after midnight. Every rule is a row-level expression, so there is
no shuffle before the per-employee aggregation.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import (
    EXEMPT_POSITIONS,
    PAY_POLICIES,
    SCHEDULE_EXEMPT_POSITIONS,
    PayPolicy,
)
from tillbook.functions.money import null_to_zero
from tillbook.functions.rules import first_matching_label
from tillbook.functions.text import is_not_blank, trimmed
from tillbook.functions.times import (
    LOCAL_DAY_NAMES,
    MINUTES_PER_DAY,
    parse_cell_date,
    parse_clock_minutes,
    format_clock_minutes,
    day_name,
    is_malformed_clock,
)
from tillbook.operators.frames import lookup_join, with_columns_no_pushdown
from tillbook.operators.masters import get_master_records

# Overtime pay is a base amount plus a fixed rate per completed half hour.
OVERTIME_BASE_PAY = 20_000
HALF_HOUR_PAY = 10_000

# Lateness thresholds in minutes; each deduction tier applies once its threshold is exceeded.
LATE_TIER_MINUTES = (15, 30, 60)

# A check-in at or after this minute is treated as a missed morning punch.
NOON_MINUTE = 12 * 60

# Legacy schedule-based rules: keywords that mark a paid shift, the unpaid grace period after the
# scheduled end, the meal allowance, and the late deductions.
SCHEDULE_SHIFT_WORDS = ("r", "office", "dayoff")
SCHEDULE_GRACE_MINUTES = 60
SCHEDULE_MEAL_START_MINUTE = 20 * 60
SCHEDULE_MEAL_ALLOWANCE = 15_000
SCHEDULE_WAREHOUSE_MEAL_ALLOWANCE = 17_000
SCHEDULE_LATE_DEDUCTIONS = (15_000, 25_000, 40_000)

VALID_ROW_STATE = "good"
AMOUNT_COLUMNS = ("overtime", "meal", "deduction")

_SATURDAY = 5
_PUNCH_COLUMNS = {"in_minute": "check_in", "out_minute": "check_out"}
_SCHEDULE_COLUMNS = {"due_in": "schedule_in", "due_out": "schedule_out"}
_TERMS_SCHEMA = """
    start int, overtime_from int, meal_from int, meal_amount bigint, late_deductions array<bigint>,
    weekend_flat_pay bigint, saturday_closing int, sunday_closing int, saturday_cap bigint
"""


def clean_attendance(
    raw_attendance: DataFrame,
    masters: DataFrame,
    policies: Mapping[str, PayPolicy] = PAY_POLICIES,
    exempt_positions: Iterable[str] = EXEMPT_POSITIONS,
) -> DataFrame:
    """Parse the rows of overtime-eligible staff and add their ``policy`` and its ``terms``.

    ``row_state`` is ``good``, ``bad_date`` or ``bad_punch``. A missing punch counts as valid.
    """
    org_policies = get_organisation_policies(masters).filter(
        F.col("policy").isin(*policies)
    )
    org_policies = org_policies.withColumn(
        "terms", _build_policy_terms_map(policies)[F.col("policy")]
    )
    return _parse_attendance(
        raw_attendance, org_policies, exempt_positions, {"bad_punch": _PUNCH_COLUMNS}
    )


def get_organisation_policies(masters: DataFrame) -> DataFrame:
    """Return the pay ``policy`` of each ``organisation``. Names must match exactly."""
    organisations = get_master_records(
        masters, "organisation", organisation="record_name", policy="record_code"
    )
    policy = F.min_by("policy", "organisation_id").alias("policy")
    return organisations.groupBy("organisation").agg(policy)


def is_weekday() -> Column:
    """Return whether ``work_date`` falls on Monday to Friday."""
    return F.weekday("work_date") < _SATURDAY


def compute_daily_pay(attendance: DataFrame) -> DataFrame:
    """Return valid ``clean_attendance`` rows with ``next_day``, ``late_minutes`` and pay amounts."""
    terms = F.col("terms")
    is_next_day = (F.col("out_minute") <= terms["start"]).eqNullSafe(True)
    valid_rows = attendance.filter(F.col("row_state") == VALID_ROW_STATE).withColumns(
        {
            "next_day": is_next_day,
            "left_at": F.col("out_minute")
            + F.when(is_next_day, MINUTES_PER_DAY).otherwise(0),
            "late_minutes": F.greatest(F.col("in_minute") - terms["start"], F.lit(0)),
        }
    )
    return _with_amounts(
        valid_rows,
        overtime=F.when(is_weekday(), weekday_overtime()).otherwise(weekend_overtime()),
        meal=F.when(is_weekday(), meal_allowance()),
        deduction=F.when(is_weekday(), late_deduction()),
    )


def weekday_overtime() -> Column:
    """Return base pay plus half-hour pay past the policy's threshold, or null if none is due."""
    return OVERTIME_BASE_PAY + _half_hour_pay(
        F.col("terms.overtime_from"), F.col("left_at")
    )


def meal_allowance() -> Column:
    """Return the allowance for weekday overtime lasting until meal time, or null if none is due."""
    meal_threshold = F.greatest("terms.overtime_from", "terms.meal_from")
    return F.when(F.col("left_at") >= meal_threshold, F.col("terms.meal_amount"))


def weekend_overtime() -> Column:
    """Return Saturday or Sunday pay, which requires both punches, or null if none is due."""
    terms, left_at = F.col("terms"), F.col("left_at")
    is_saturday = F.weekday("work_date") == _SATURDAY
    closing_time = F.when(is_saturday, terms["saturday_closing"]).otherwise(
        terms["sunday_closing"]
    )
    uncapped_pay = F.when(
        closing_time.isNull(), _half_hour_pay(F.col("in_minute"), left_at)
    ).otherwise(OVERTIME_BASE_PAY + _half_hour_pay(closing_time, left_at))
    capped_pay = F.least(
        null_to_zero(uncapped_pay), F.when(is_saturday, terms["saturday_cap"])
    )
    return F.when(
        _has_both_punches(), F.coalesce(terms["weekend_flat_pay"], capped_pay)
    )


def late_deduction() -> Column:
    """Return the deduction for the highest lateness tier reached, or null if none is due."""
    deduction = _tier_amount(F.col("late_minutes"), F.col("terms.late_deductions"))
    return F.when(F.col("in_minute") < NOON_MINUTE, deduction)


def clean_scheduled_attendance(
    raw_attendance: DataFrame,
    masters: DataFrame,
    exempt_positions: Iterable[str] = SCHEDULE_EXEMPT_POSITIONS,
) -> DataFrame:
    """Parse attendance under the legacy rules, which apply to every listed organisation.

    The schedule is validated too, so ``row_state`` may also be ``bad_schedule``.
    """
    paid_shifts = raw_attendance.filter(
        F.lower("shift").rlike("|".join(SCHEDULE_SHIFT_WORDS))
    )
    time_cols_by_state = {
        "bad_punch": _PUNCH_COLUMNS,
        "bad_schedule": _SCHEDULE_COLUMNS,
    }
    return _parse_attendance(
        paid_shifts,
        get_organisation_policies(masters),
        exempt_positions,
        time_cols_by_state,
    )


def compute_daily_pay_by_schedule(attendance: DataFrame) -> DataFrame:
    """Compute pay under the legacy rules, which use each row's schedule and stop at midnight.

    A day without a schedule is a day off, on which all time worked is overtime.
    """
    left_at = F.col("out_minute")
    is_scheduled = (
        is_weekday() & (F.col("due_in") + F.col("due_out") + left_at).isNotNull()
    )
    after_shift_pay = OVERTIME_BASE_PAY + _half_hour_pay(
        F.col("due_out") + SCHEDULE_GRACE_MINUTES, left_at
    )
    is_warehouse = F.col("policy") == "retail_warehouse"
    meal = F.when(is_warehouse, SCHEDULE_WAREHOUSE_MEAL_ALLOWANCE).otherwise(
        SCHEDULE_MEAL_ALLOWANCE
    )
    deductions = F.lit(list(SCHEDULE_LATE_DEDUCTIONS))
    late_minutes = F.col("in_minute") - F.col("due_in")
    day_off_pay = _half_hour_pay(F.col("in_minute"), left_at)
    return _with_amounts(
        attendance.filter(
            (F.col("row_state") == VALID_ROW_STATE)
            & (is_scheduled | _has_both_punches())
        ),
        overtime=F.when(is_scheduled, after_shift_pay).otherwise(day_off_pay),
        meal=F.when(
            is_scheduled
            & after_shift_pay.isNotNull()
            & (left_at >= SCHEDULE_MEAL_START_MINUTE),
            meal,
        ),
        deduction=F.when(is_weekday(), _tier_amount(late_minutes, deductions)),
    )


def build_attendance_detail(daily_pay: DataFrame) -> DataFrame:
    """Return the days with overtime pay or a deduction, formatted for payroll."""
    return daily_pay.filter((F.col("overtime") > 0) | (F.col("deduction") > 0)).select(
        "employee_id",
        "full_name",
        "organisation",
        "job_position",
        "work_date",
        day_name("work_date", LOCAL_DAY_NAMES).alias("day_name"),
        *(
            format_clock_minutes(F.col(minute_col)).alias(punch_col)
            for minute_col, punch_col in _PUNCH_COLUMNS.items()
        ),
        *AMOUNT_COLUMNS,
    )


def summarize_attendance(detail: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the amounts per employee. Rows without an employee id cannot be paid and are dropped."""
    payable_rows = detail.filter(F.isnotnull("employee_id"))
    return payable_rows.groupBy(*group_cols).agg(
        *(F.sum(name).alias(f"{name}_total") for name in AMOUNT_COLUMNS)
    )


def get_malformed_attendance(attendance: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw date and times and the rejection ``reason``."""
    return attendance.filter(F.col("row_state") != VALID_ROW_STATE).select(
        "employee_id",
        "full_name",
        "organisation",
        F.col("date_text").alias("work_date"),
        *_SCHEDULE_COLUMNS.values(),
        *_PUNCH_COLUMNS.values(),
        F.col("row_state").alias("reason"),
    )


def _parse_attendance(
    raw_attendance: DataFrame,
    organisations: DataFrame,
    exempt_positions: Iterable[str],
    time_cols_by_state: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Parse the date and time columns. A malformed time sets the error state it is listed under."""
    normalized_positions = [position.strip().lower() for position in exempt_positions]
    is_exempt = (
        F.lower(trimmed("job_position")).isin(normalized_positions).eqNullSafe(True)
    )
    eligible_rows = raw_attendance.filter(is_not_blank(F.col("full_name")) & ~is_exempt)
    parsed_columns = {"work_date": parse_cell_date("date_text")}
    for state, time_cols in time_cols_by_state.items():
        parsed_columns[state] = F.greatest(
            *(is_malformed_clock(F.col(raw_col)) for raw_col in time_cols.values())
        )
        parsed_columns.update(
            {name: parse_clock_minutes(raw_col) for name, raw_col in time_cols.items()}
        )
    joined = lookup_join(eligible_rows, organisations, "organisation", "inner")
    error_conditions = {
        "bad_date": F.isnull("work_date"),
        **{state: F.col(state) for state in time_cols_by_state},
    }
    return with_columns_no_pushdown(
        joined.withColumnRenamed("work_date", "date_text"), parsed_columns
    ).withColumns(
        {
            "full_name": trimmed("full_name"),
            "row_state": first_matching_label(error_conditions, VALID_ROW_STATE),
        }
    )


def _build_policy_terms_map(policies: Mapping[str, PayPolicy]) -> Column:
    """Build a constant map column from policy name to terms, with times of day as minutes."""
    terms = {name: asdict(policy) for name, policy in policies.items()}
    terms_json = json.dumps(terms, default=lambda t: t.hour * 60 + t.minute)
    return F.from_json(F.lit(terms_json), f"map<string, struct<{_TERMS_SCHEMA}>>")


def _with_amounts(df: DataFrame, **amounts: Column) -> DataFrame:
    return with_columns_no_pushdown(
        df,
        {name: null_to_zero(amount).cast("bigint") for name, amount in amounts.items()},
    )


def _half_hour_pay(start: Column, end: Column) -> Column:
    return F.when(end >= start, F.floor((end - start) / 30) * HALF_HOUR_PAY)


def _tier_amount(late_minutes: Column, amounts: Column) -> Column:
    tiers_reached = sum(
        (late_minutes > threshold).cast("int") for threshold in LATE_TIER_MINUTES
    )
    return F.get(amounts, tiers_reached - 1)


def _has_both_punches() -> Column:
    return F.isnotnull("in_minute") & F.isnotnull("out_minute")
