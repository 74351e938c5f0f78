SELECT employee_id, full_name, sum(overtime)::BIGINT AS overtime_total,
    sum(meal)::BIGINT AS meal_total, sum(deduction)::BIGINT AS deduction_total
FROM {{schedule_pay_detail}}
WHERE employee_id IS NOT NULL
GROUP BY ALL
