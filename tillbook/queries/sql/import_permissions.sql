WITH masters AS {{keyed_masters}}
SELECT file_name, f.kind, submitter, u.parent_id AS user_branch_id,
    coalesce(u.parent_id = 1 OR if(f.kind = 'transfer',
        b.name_key = upper(header[2]), u.name_key IN ('ERPADMIN', 'SUPERVISOR')), false) AS allowed
FROM {{sheet_files}} f
LEFT JOIN masters u ON u.kind = 'user' AND u.name_key = upper(rtrim(submitter, ' '))
LEFT JOIN masters b ON b.kind = 'branch' AND b.record_id = u.parent_id
WHERE f.kind IN ('transfer', 'product')
QUALIFY row_number() OVER (PARTITION BY file_name, f.kind ORDER BY u.record_id) = 1
