SELECT order_id, created_at, first(outlet_name ORDER BY id) AS outlet_name, count(*) AS n_lines,
    first(subtotal_header ORDER BY id) - sum(subtotal_detail) AS subtotal_gap,
    first(total_tax_amount ORDER BY id) - sum(tax_amount) AS tax_gap
FROM order_lines
GROUP BY order_id, created_at
HAVING subtotal_gap <> 0 OR tax_gap <> 0
