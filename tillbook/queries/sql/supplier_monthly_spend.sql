SELECT *, rank() OVER (PARTITION BY month_start ORDER BY spend_idr DESC)::INT AS spend_rank
FROM (
    SELECT supplier_id, date_trunc('month', po_date)::DATE AS month_start, count(*) AS n_orders,
        count(*) FILTER (rate = 0) AS n_without_rate, round(sum(grand_total * rate), 2) AS spend_idr
    FROM {{purchase_import_job}}
    GROUP BY ALL
)
