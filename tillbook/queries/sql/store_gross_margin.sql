SELECT date_trunc('month', sales_date)::DATE AS month_start, branch_id,
    coalesce(group_id, -1) AS group_id, count(*) AS n_lines,
    count(*) FILTER (cost_is_fallback) AS n_fallback,
    round(coalesce(sum(unit_price * qty) FILTER (NOT cost_is_fallback), 0), 2) AS revenue,
    round(coalesce(sum(unit_cost * qty) FILTER (NOT cost_is_fallback), 0), 2) AS cost,
    revenue - cost AS margin,
    round(coalesce(sum(unit_price * qty) FILTER (cost_is_fallback), 0), 2) AS uncosted_revenue
FROM {{daily_store_sales}}
JOIN {{fifo_sales_cost}} USING (sales_date, branch_id, product_id, pos_product_id, qty)
JOIN products USING (product_id)
GROUP BY 1, 2, 3
