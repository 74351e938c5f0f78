SELECT s.sales_date, s.branch_id, s.product_id, s.pos_product_id, s.location_id, s.qty,
    coalesce(sum(in_qty) FILTER (moved_at::DATE <= sales_date)
        - sum(out_qty) FILTER (moved_at::DATE <= sales_date), 0) AS on_hand,
    trunc(coalesce(sum(in_qty) - sum(out_qty), 0)) < trunc(s.qty) AS still_short
FROM {{daily_store_sales}} s LEFT JOIN stock_ledger USING (product_id, location_id)
GROUP BY 1, 2, 3, 4, 5, 6
HAVING trunc(on_hand) < trunc(s.qty)
