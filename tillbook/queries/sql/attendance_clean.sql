SELECT employee_id, full_name, organisation, job_position, policy, work_date,
    nullif(minutes[1], -1) AS in_minute, nullif(minutes[2], -1) AS out_minute, CASE
    WHEN work_date IS NULL THEN 'bad_date'
    WHEN minutes[1] = -1 OR minutes[2] = -1 THEN 'bad_punch'
    ELSE 'good' END AS row_state
FROM {{parsed_attendance}}
WHERE policy IN ('office', 'office_warehouse', 'finance', 'depot', 'retail_warehouse')
    AND title NOT IN ('asm', 'graphic design', 'host live streaming', 'staff toko')
