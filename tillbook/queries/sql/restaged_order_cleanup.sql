SELECT id, order_id, order_detail_id, subtotal_detail,
    first_value(id) OVER copies AS kept_id,
    coalesce(first_value(is_sync) OVER copies, false) AS kept_posted
FROM order_lines
WHERE order_detail_id IS NOT NULL
WINDOW copies AS (PARTITION BY order_id, order_detail_id ORDER BY id)
QUALIFY id <> kept_id
