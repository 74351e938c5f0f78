WITH answers AS (
    SELECT *, json_extract(content, '$.products[*]') AS items,
        if(http_status = 200, content ->> 'error_message', NULL) AS batch_error,
        http_status <> 200 OR content IS NULL OR batch_error IS NOT NULL AS batch_failed
    FROM {{response_objects}}
    WHERE endpoint IN ('create_products', 'update_products')
)
SELECT response_id, 0 AS item_no, endpoint, NULL AS sku, NULL AS pos_product_id,
    'batch_failed' AS outcome, batch_error AS error_message
FROM answers
WHERE batch_failed
UNION ALL
SELECT response_id, item_no::INT, endpoint, item ->> 'sku', item ->> 'product_id',
    if((item ->> 'error_message') IS NULL, 'succeeded', 'failed'), item ->> 'error_message'
FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM answers)
WHERE NOT batch_failed
