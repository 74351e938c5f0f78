SELECT employee_id, work_date, policy, out_minute, next_day, overtime, meal
FROM {{daily_pay}}
WHERE day_no <= 5
