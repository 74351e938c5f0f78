SELECT employee_id, work_date, policy, in_minute, late_minutes, deduction
FROM {{daily_pay}}
WHERE day_no <= 5 AND in_minute IS NOT NULL
