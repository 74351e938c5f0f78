WITH attempts AS (
    SELECT * REPLACE (upper(rtrim(sku, ' ')) AS sku)
    FROM {{product_feed_results}}
    WHERE outcome <> 'batch_failed' AND rtrim(sku, ' ') <> ''
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, sku ORDER BY response_id, item_no) AS turn
    FROM attempts
)
SELECT endpoint, sku, product_id, max(turn) AS n_attempts,
    max(turn) - coalesce(max(turn) FILTER (outcome = 'succeeded'), 0) AS n_failed_since,
    last(response_id ORDER BY turn) AS last_response_id,
    last(error_message ORDER BY turn) AS error_message
FROM counted LEFT JOIN {{sku_ids}} ON sku_key = sku
GROUP BY 1, 2, 3
HAVING last(outcome ORDER BY turn) = 'failed'
