SELECT h.order_id, line_no, order_date, outlet_name, customer_id, customer_email, total_amount,
    r ->> 'order_detail_id' AS order_detail_id, r ->> 'product_id' AS product_id,
    r ->> 'sku' AS sku, amounts['quantity'] AS quantity, amounts['base_price'] AS base_price,
    amounts['subtotal'] AS subtotal_detail,
    coalesce(amounts['discount_percentage'], 0)::DECIMAL(5, 2) AS discount_percentage_detail,
    amounts['tax_amount'] AS tax_amount,
    if(base_price > 1, share[1], 0)::DECIMAL(18, 6) AS amount_point,
    if(base_price > 1, share[2], 0)::DECIMAL(18, 6) AS amount_voucher,
    request_day::TIMESTAMP AS created_at, NULL::BOOLEAN AS is_sync
FROM {{order_page_scan}} h
JOIN {{order_intake_status}} USING (response_id, order_no)
JOIN {{landed_records}} USING (response_id, order_no)
JOIN {{tender_shares}} USING (response_id, order_no)
WHERE outcome = 'new' AND line_no > 0
