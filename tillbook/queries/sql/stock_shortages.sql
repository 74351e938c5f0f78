SELECT sales_date, branch_id, product_id, pos_product_id, location_id, unit_price, qty,
    gross_total, points, vouchers, coalesce(b.on_hand, 0) AS on_hand
FROM {{daily_store_sales}} LEFT JOIN {{stock_on_hand}} b USING (product_id, location_id)
WHERE trunc(coalesce(b.on_hand, 0)) < trunc(qty)
