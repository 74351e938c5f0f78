-- The rows of listed organisations. Clock times become minutes, or -1 where they are malformed.
WITH trimmed AS (
    SELECT *, list_transform(
        [full_name, job_position, work_date, check_in, check_out, schedule_in, schedule_out],
        lambda t: regexp_replace(coalesce(t, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS texts
    FROM attendance_rows
), organisations AS (
    SELECT record_name AS organisation, first(record_code ORDER BY record_id) AS policy
    FROM master_records
    WHERE kind = 'organisation'
    GROUP BY 1
)
SELECT employee_id, texts[1] AS full_name, organisation, job_position, lower(texts[2]) AS title,
    policy, shift,
    CASE WHEN regexp_matches(texts[3], '^\d{4}-\d\d-\d\d') AND texts[3] >= '0001'
        THEN try_cast(texts[3][:10] AS DATE) END AS work_date,
    list_transform(texts[4:], lambda t: CASE
        WHEN t IN ('', '99:99') THEN NULL
        WHEN regexp_full_match(t, '([01]?\d|2[0-3]):[0-5]\d')
            THEN split_part(t, ':', 1)::INT * 60 + split_part(t, ':', 2)::INT
        ELSE -1 END) AS minutes
FROM trimmed JOIN organisations USING (organisation)
WHERE texts[1] <> '' AND title NOT IN ('direktur', 'manager', 'marketing manager',
    'sales marketing', 'e-commerce operation', 'e-commerce specialist')
