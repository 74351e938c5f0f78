SELECT * EXCLUDE (d.location_id, d.customer_id, d.customer_location_id), sales_date AS doc_date,
    row_number() OVER (PARTITION BY so_number ORDER BY product_id, pos_product_id)::INT AS line_no,
    coalesce(unit_price, 0) AS price, price * qty AS line_total
FROM {{daily_store_sales}} JOIN {{numbered_store_days}} d USING (sales_date, branch_id)
