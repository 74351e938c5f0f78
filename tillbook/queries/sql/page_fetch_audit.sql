WITH RECURSIVE answers AS (
    SELECT *, http_status = 200 AND content IS NOT NULL AS readable
    FROM {{response_objects}}
    WHERE endpoint = 'orders' AND fetch_id IS NOT NULL
), pages AS (
    SELECT fetch_id, page_no, len(json_extract(content, '$.orders[*]')) AS n_orders,
        (content -> 'has_next_item')::VARCHAR = 'true' AS has_next
    FROM answers
    WHERE readable AND page_no >= 0
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY response_id) = 1
), wanted AS (
    SELECT DISTINCT fetch_id, 0 AS page_no FROM answers
    UNION ALL
    SELECT fetch_id, page_no + 1 FROM wanted JOIN pages USING (fetch_id, page_no) WHERE has_next
), lacking AS (
    SELECT fetch_id, page_no AS resume_page FROM wanted ANTI JOIN pages USING (fetch_id, page_no)
)
SELECT fetch_id, n_responses, n_failed, coalesce(n_pages, 0) AS n_pages,
    coalesce(n_orders, 0)::BIGINT AS n_orders, resume_page IS NULL AS complete, resume_page
FROM (
    SELECT fetch_id, count(*) AS n_responses, count(*) FILTER (NOT readable) AS n_failed
    FROM answers GROUP BY 1
)
LEFT JOIN (
    SELECT fetch_id, count(*) AS n_pages, sum(n_orders) AS n_orders FROM pages GROUP BY 1
) USING (fetch_id)
LEFT JOIN lacking USING (fetch_id)
