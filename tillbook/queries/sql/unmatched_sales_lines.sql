SELECT id, sales_date, outlet_name, sku, subtotal_detail, CASE
    WHEN branch_id IS NULL THEN 'unknown_store'
    WHEN skipped THEN 'skipped_store'
    WHEN NOT postable THEN 'incomplete_store'
    ELSE 'unknown_sku' END AS reason
FROM {{matched_lines}}
WHERE is_waiting AND NOT is_postable
