WITH days AS (
    SELECT *, minutes[1] AS came, minutes[2] AS went, minutes[4] + 60 AS threshold,
        isodow(work_date) AS day_no, if(day_no <= 5, came - minutes[3], 0) AS late,
        day_no <= 5 AND list_count(minutes[2:]) = 3 AS scheduled
    FROM {{parsed_attendance}}
    WHERE regexp_matches(lower(shift), 'r|office|dayoff')
        AND work_date IS NOT NULL AND NOT list_contains(minutes, -1)
)
SELECT employee_id, full_name, organisation, job_position, work_date,
    ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][day_no] AS day_name,
    printf('%02d:%02d', came // 60, came % 60) AS check_in,
    printf('%02d:%02d', went // 60, went % 60) AS check_out,
    CASE WHEN scheduled THEN if(went >= threshold, 20000 + (went - threshold) // 30 * 10000, 0)
        ELSE if(went >= came, (went - came) // 30 * 10000, 0) END::BIGINT AS overtime,
    CASE WHEN scheduled AND overtime > 0 AND went >= 1200
        THEN if(policy = 'retail_warehouse', 17000, 15000) ELSE 0 END::BIGINT AS meal,
    CASE WHEN late > 60 THEN 40000 WHEN late > 30 THEN 25000 WHEN late > 15 THEN 15000
        ELSE 0 END::BIGINT AS deduction
FROM days
WHERE (scheduled OR came IS NOT NULL AND went IS NOT NULL) AND (overtime > 0 OR deduction > 0)
