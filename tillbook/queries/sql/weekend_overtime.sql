SELECT employee_id, work_date, policy, in_minute, out_minute, overtime
FROM {{daily_pay}}
WHERE day_no > 5
