from datetime import time

from tests.support.compare import read_export, values
from tests.support.tables import make_df
from tillbook.config import PAY_POLICIES, PayPolicy
from tillbook.operators import attendance
from tillbook.plans import payroll

MONDAY = "2024-01-01"
SATURDAY = "2024-01-06"
SUNDAY = "2024-01-07"

# Policy, work date, check-in, check-out, then expected overtime, meal allowance and deduction.
PAYROLL_CASES = [
    ("office", MONDAY, "08:45", "18:29", 0, 0, 0),
    ("office", MONDAY, "08:46", "18:30", 20000, 0, 25000),
    ("office", MONDAY, "09:01", "20:00", 50000, 15000, 35000),
    ("office", MONDAY, "09:31", "01:00", 150000, 15000, 50000),
    ("office", MONDAY, "11:59", None, 0, 0, 50000),
    ("office", MONDAY, "12:00", "17:30", 0, 0, 0),
    ("office", MONDAY, "99:99", "19:00", 30000, 0, 0),
    ("office", SATURDAY, "09:00", "12:45", 70000, 0, 0),
    ("office_warehouse", MONDAY, "09:30", "21:00", 40000, 17000, 0),
    ("retail_warehouse", MONDAY, "08:30", "20:00", 50000, 17000, 0),
    ("finance", SUNDAY, "10:00", "10:05", 250000, 0, 0),
    ("depot", MONDAY, "10:31", "21:00", 40000, 0, 25000),
    ("depot", SATURDAY, "10:00", "21:00", 60000, 0, 0),
    ("depot", SUNDAY, "10:00", "21:00", 80000, 0, 0),
    ("depot", SATURDAY, "10:00", None, 0, 0, 0),
]


def day(organisation, work_date, check_in, check_out, **overrides) -> dict:
    """Build an attendance row for a test employee."""
    punches = {"work_date": work_date, "check_in": check_in, "check_out": check_out}
    employee = {"employee_id": "E1", "full_name": "Ana", "organisation": organisation}
    return {**employee, **punches, **overrides}


def make_organisations(spark, *policies):
    """Build one organisation master record per pay policy, named after the policy."""
    records = [(n, "organisation", policy, policy) for n, policy in enumerate(policies)]
    return make_df(spark, "master_records", records)


def test_daily_pay_matches_expected_amounts(spark):
    rows = [
        day(*case[:4], employee_id=f"{n:02d}") for n, case in enumerate(PAYROLL_CASES)
    ]
    master_df = make_organisations(spark, *PAY_POLICIES)
    clean_df = attendance.clean_attendance(
        make_df(spark, "attendance_rows", rows), master_df
    )
    pay_df = attendance.compute_daily_pay(clean_df)
    amounts = [
        row[1:] for row in values(pay_df, "employee_id", *attendance.AMOUNT_COLUMNS)
    ]
    assert amounts == [case[4:] for case in PAYROLL_CASES]


def test_overtime_pay_applies_custom_policies_and_exports_three_datasets(
    spark, tmp_path
):
    rows = [
        day("bakery", MONDAY, "05:20", "14:00", job_position="Manager"),
        day("bakery", MONDAY, "05:00", "22:00", job_position=" owner"),
        day("bakery", "2024-02-30", "05:00", "14:00"),
        day("bakery", MONDAY, "5 am", "14:00"),
        day("office", MONDAY, "09:00", "22:00"),
    ]
    policies = {"bakery": PayPolicy(time(5), time(13), time(14), 9_000, (1, 2, 3))}
    master_df = make_organisations(spark, "bakery", "office")
    rows = make_df(spark, "attendance_rows", rows)
    paths = payroll.run_overtime_pay(
        rows, master_df, str(tmp_path), policies, ["Owner"]
    ).paths

    (summary,) = read_export(paths["pay_summary"])
    assert list(summary.values()) == ["E1", "Ana", "bakery", "40000", "9000", "1"]
    (detail,) = read_export(paths["pay_detail"])
    assert (detail["day_name"], detail["check_in"]) == ("Senin", "05:20")
    quarantined = {
        (row["reason"], row["work_date"])
        for row in read_export(paths["pay_quarantine"])
    }
    assert quarantined == {("bad_date", "2024-02-30"), ("bad_punch", MONDAY)}


def test_legacy_pay_rules_use_scheduled_hours(spark, tmp_path):
    base_row = day(
        "store", MONDAY, "13:01", "20:00", shift="Regular", schedule_in="12:00"
    )
    rows = [{**base_row, "schedule_out": end} for end in ("18:00", "6 pm")]
    rows = make_df(spark, "attendance_rows", rows)
    result = payroll.run_schedule_pay(
        rows, make_organisations(spark, "store"), str(tmp_path)
    )
    assert values(result.summary) == [("E1", "Ana", 40000, 15000, 40000)]
    assert [row["reason"] for row in read_export(result.paths["pay_quarantine"])] == [
        "bad_schedule"
    ]
