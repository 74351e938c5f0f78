WITH days AS (
    SELECT *, isodow(work_date) AS day_no,
        CASE policy WHEN 'depot' THEN 600 WHEN 'office_warehouse' THEN 570 ELSE 510 END AS begins,
        if(policy IN ('depot', 'office_warehouse'), 1200, 1110) AS threshold,
        if(day_no = 6, 900, 1080) AS closing,
        coalesce(out_minute <= begins, false) AS next_day,
        out_minute + if(next_day, 1440, 0) AS left_at,
        greatest(in_minute - begins, 0) AS late_minutes
    FROM {{attendance_clean}}
    WHERE row_state = 'good'
)
SELECT *, CASE
    WHEN day_no <= 5 THEN if(left_at >= threshold, 20000 + (left_at - threshold) // 30 * 10000, 0)
    WHEN in_minute IS NULL OR out_minute IS NULL THEN 0
    WHEN policy = 'finance' THEN 250000
    WHEN policy <> 'depot' THEN if(left_at >= in_minute, (left_at - in_minute) // 30 * 10000, 0)
    WHEN left_at < closing THEN 0
    WHEN day_no = 6 THEN least(60000, 20000 + (left_at - closing) // 30 * 10000)
    ELSE 20000 + (left_at - closing) // 30 * 10000 END::BIGINT AS overtime,
    CASE
    WHEN day_no > 5 OR overtime = 0 OR policy = 'depot' THEN 0
    WHEN NOT next_day AND out_minute < if(policy = 'office_warehouse', 1260, 1200) THEN 0
    WHEN policy IN ('office', 'finance') THEN 15000
    ELSE 17000 END::BIGINT AS meal,
    CASE
    WHEN day_no > 5 OR in_minute >= 720 THEN 0
    WHEN late_minutes > 60 THEN if(policy = 'depot', 40000, 50000)
    WHEN late_minutes > 30 THEN if(policy = 'depot', 25000, 35000)
    WHEN late_minutes > 15 THEN if(policy = 'depot', 15000, 25000)
    ELSE 0 END::BIGINT AS deduction
FROM days
