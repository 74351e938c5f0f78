SELECT employee_id, full_name, organisation, sum(overtime)::BIGINT AS overtime_total,
    sum(meal)::BIGINT AS meal_total, sum(deduction)::BIGINT AS deduction_total
FROM {{attendance_pay_detail}}
WHERE employee_id IS NOT NULL
GROUP BY ALL
