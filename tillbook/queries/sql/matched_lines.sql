-- Every staging line with its store and its product, where it has them.
SELECT l.* EXCLUDE (product_id, customer_id), l.order_date::DATE AS sales_date,
    coalesce(l.product_id, '') AS pos_product_id, s.*, p.product_id,
    l.is_sync IS NULL AND l.base_price > 1 AS is_waiting,
    is_waiting AND coalesce(s.postable, false) AND p.product_id IS NOT NULL AS is_postable
FROM order_lines l
LEFT JOIN {{store_accounts}} s
    ON upper(rtrim(l.outlet_name, ' ')) = upper(rtrim(s.branch_name, ' '))
LEFT JOIN {{sku_ids}} p ON upper(rtrim(l.sku, ' ')) = p.sku_key
