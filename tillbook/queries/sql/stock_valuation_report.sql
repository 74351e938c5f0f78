SELECT p.sku, if(f.record_id IS NULL, p.product_name, f.record_name) AS display_name,
    b.record_name AS branch_name, l.record_name AS location_name,
    g.record_name AS product_group, t.record_name AS product_type,
    sum(in_qty::DECIMAL(20, 6) - out_qty) AS qty,
    round(sum((in_qty::DECIMAL(20, 6) - out_qty) * unit_cost), 6) AS stock_value
FROM stock_ledger s
JOIN products p USING (product_id)
JOIN master_records l ON l.kind = 'location' AND l.record_id = s.location_id
JOIN master_records b ON b.kind = 'branch' AND b.record_id = l.parent_id
LEFT JOIN master_records g ON g.kind = 'product_group' AND g.record_id = p.group_id
LEFT JOIN master_records t ON t.kind = 'product_type' AND t.record_id = p.type_id
LEFT JOIN master_records f ON f.kind = 'product_family'
    AND f.record_id = try_cast(regexp_extract(p.family_ref, '^ *(\d+) *$', 1) AS BIGINT)
WHERE contains(upper(b.record_name), 'TOKOVA')
GROUP BY 1, 2, 3, 4, 5, 6
HAVING qty <> 0
