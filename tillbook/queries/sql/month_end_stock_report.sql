WITH movements AS (
    SELECT *, date_trunc('month', moved_at)::DATE AS month_start FROM stock_ledger
), calendar AS (
    SELECT product_id, location_id, month_start
    FROM (SELECT product_id, location_id, min(month_start) AS since FROM movements GROUP BY ALL)
    JOIN (SELECT DISTINCT month_start FROM movements) ON month_start >= since
), months AS (
    SELECT product_id, location_id, month_start, count(moved_at) AS n_movements,
        coalesce(sum(m.in_qty), 0) AS in_qty, coalesce(sum(m.out_qty), 0) AS out_qty,
        round(coalesce(sum(m.in_qty::DECIMAL(38, 6) * unit_cost), 0), 6) AS in_value,
        round(coalesce(sum(m.out_qty::DECIMAL(38, 6) * unit_cost), 0), 6) AS out_value
    FROM calendar LEFT JOIN movements m USING (product_id, location_id, month_start)
    GROUP BY ALL
)
SELECT product_id, location_id, month_start, n_movements,
    coalesce(sum(in_qty - out_qty) OVER earlier, 0) AS opening_qty, in_qty, out_qty,
    opening_qty + in_qty - out_qty AS closing_qty,
    coalesce(sum(in_value - out_value) OVER earlier, 0) AS opening_value, in_value, out_value,
    opening_value + in_value - out_value AS closing_value
FROM months
WINDOW earlier AS (PARTITION BY product_id, location_id ORDER BY month_start
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
