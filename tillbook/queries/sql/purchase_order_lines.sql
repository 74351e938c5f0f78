SELECT file_name, row_no, po_number, product_id, numbers[3] AS qty, numbers[4] AS price, vat_pct,
    round(qty::DECIMAL(20, 6) * price * (1 + vat_pct::DECIMAL(20, 6) * 0.01), 6) AS line_total,
    po_date AS needed_on, 1::BIGINT AS status
FROM {{numbered_purchases}} JOIN {{sheet_lines}} USING (file_name)
WHERE kind = 'purchase'
