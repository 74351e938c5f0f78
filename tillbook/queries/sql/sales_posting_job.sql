SELECT sales_date, branch_id, so_number, do_number, invoice_number, n_lines,
    coalesce(n_short, 0) AS n_short, grand_total, tender_net, invoice_total, cost_total
FROM {{numbered_store_days}}
JOIN (
    SELECT sales_date, branch_id, round(sum(qty * unit_cost), 6) AS cost_total
    FROM {{fifo_sales_cost}} GROUP BY ALL
) USING (sales_date, branch_id)
LEFT JOIN (
    SELECT sales_date, branch_id, count(*) AS n_short FROM {{stock_shortages}} GROUP BY ALL
) USING (sales_date, branch_id)
