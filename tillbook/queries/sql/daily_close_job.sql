WITH loaded AS MATERIALIZED {{staging_after_load}}
SELECT * FROM (
    WITH order_lines AS (SELECT * FROM loaded)
    SELECT *
    FROM {{sales_posting_job}}
    JOIN (
        SELECT sales_date, branch_id, count(*) FILTER (is_new) AS n_new_lines
        FROM {{matched_lines}} WHERE is_postable GROUP BY ALL
    ) USING (sales_date, branch_id)
)
