SELECT order_date::DATE AS order_day, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
    count(*) AS n_ids, count(*) FILTER (is_sync IS NULL) AS n_waiting,
    sum(subtotal_detail) AS subtotal,
    coalesce(sum(amount_point), 0) AS points, coalesce(sum(amount_voucher), 0) AS vouchers
FROM {{staging_after_load}}
GROUP BY 1
