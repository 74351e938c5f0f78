WITH products_sold AS (
    SELECT branch_id, product_id, count(*) AS n_movements,
        sum(greatest(qty, 0)) AS qty_out, sum(greatest(-qty, 0)) AS qty_returned,
        sum(qty * unit_cost) AS cost, sum(greatest(-qty, 0) * unit_cost) AS value_returned
    FROM {{fifo_sales_cost}}
    GROUP BY ALL
), layers AS (
    SELECT * FROM cost_layers WHERE qty > 0
    UNION ALL BY NAME
    SELECT product_id, location_id, sales_date::TIMESTAMP AS stock_date, pos_product_id,
        (-qty)::DECIMAL(18, 6) AS qty, unit_cost::DECIMAL(18, 6) AS unit_cost
    FROM {{fifo_sales_cost}} JOIN {{store_accounts}} USING (branch_id)
    WHERE qty < 0
), laid_out AS (
    SELECT *, sum(qty) OVER (
        PARTITION BY product_id, location_id ORDER BY stock_date, layer_id NULLS LAST, pos_product_id
    ) - qty AS qty_before
    FROM layers
), shelves AS (
    SELECT product_id, location_id, sum(qty) AS qty_there,
        sum(least(qty, greatest(qty_out - qty_before, 0)) * unit_cost) AS value_taken
    FROM laid_out
    JOIN {{store_accounts}} USING (location_id)
    JOIN products_sold USING (branch_id, product_id)
    GROUP BY ALL
), debts AS (
    SELECT branch_id, count(*) AS n_invoices, sum(round(invoice_total, 2)) AS receivable
    FROM {{store_day_totals}}
    GROUP BY ALL
)
SELECT branch_id, location_id, customer_id, n_invoices, receivable,
    sum(n_movements)::BIGINT AS n_movements, sum(qty_out) AS qty_out,
    sum(qty_returned) AS qty_returned, round(sum(cost), 6) AS cost_of_goods,
    sum(least(qty_out, coalesce(qty_there, 0))) AS layer_qty_used,
    sum(qty_returned) AS layer_qty_added,
    round(sum(coalesce(value_taken, 0) - value_returned), 6) AS layer_value_lost,
    round(sum(coalesce(value_taken, 0) - value_returned - cost), 6) AS cost_variance
FROM debts
JOIN {{store_accounts}} USING (branch_id)
JOIN products_sold USING (branch_id)
LEFT JOIN shelves USING (product_id, location_id)
GROUP BY ALL
