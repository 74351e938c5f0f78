WITH demand AS (
    SELECT *, qty AS n FROM {{daily_store_sales}}
), layers AS (
    SELECT *, coalesce(qty, 0) AS q, coalesce(unit_cost, 0) AS c FROM cost_layers
)
SELECT sales_date, branch_id, product_id, pos_product_id, qty,
    coalesce(cost, 999.12) AS unit_cost, cost IS NULL AS cost_is_fallback
FROM demand LEFT JOIN {{fifo_costs}} USING (product_id, location_id, n)
