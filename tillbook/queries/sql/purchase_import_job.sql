WITH sums AS (
    SELECT file_name, sum(qty) AS total_qty, sum(qty::DECIMAL(20, 6) * price) AS net
    FROM {{purchase_order_lines}}
    GROUP BY 1
)
SELECT file_name, po_number, p.po_date, supplier_id, branch_id, p.currency, rate, n_lines,
    total_qty, round(net, 6) AS net_total,
    round(net * (1 + vat_pct::DECIMAL(20, 6) * 0.01), 6) AS grand_total,
    4::BIGINT AS status, submitter AS created_by
FROM {{numbered_purchases}} p
JOIN sums USING (file_name)
JOIN {{purchase_fx_rates}} USING (file_name)
JOIN {{sheet_files}} USING (file_name)
WHERE kind = 'purchase'
