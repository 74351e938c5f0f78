WITH flagged AS (
    SELECT id, is_sync AS was,
        if(bool_or(is_postable) OVER (PARTITION BY sales_date, branch_id), true, was) AS is_now
    FROM {{matched_lines}}
)
SELECT id, is_now AS is_sync, is_now IS DISTINCT FROM was AS changed
FROM flagged
