SELECT response_id, order_no, request_day, order_id, order_date, modified_at,
    o ->> 'outlet_name' AS outlet_name,
    nullif(o ->> 'customer_id', '') AS customer_id,
    coalesce(o ->> 'customer_first_name', '') AS customer_first_name,
    coalesce(o ->> 'customer_email', '') AS customer_email,
    amounts['subtotal'] AS subtotal_header,
    coalesce(amounts['discount_percentage'], 0)::DECIMAL(5, 2) AS discount_percentage_header,
    coalesce(amounts['total_bonus'], 0)::DECIMAL(18, 6) AS total_bonus,
    amounts['total_amount'] AS total_amount,
    n_lines
FROM {{landed_orders}} JOIN {{landed_records}} USING (response_id, order_no)
WHERE line_no = 0
