SELECT invoice_number, line_no, doc_date, branch_id, -1::BIGINT AS location_id, product_id, qty,
    price, 11::DECIMAL(5, 2) AS vat_pct, line_total, tender_net AS extra_discount, invoice_total,
    3::BIGINT AS status
FROM {{numbered_sales}}
