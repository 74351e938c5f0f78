-- What each paid line of an order carries of its points and of its vouchers.
SELECT response_id, order_no, list_transform([points, vouchers], lambda amount:
    (sign(amount) * ((2 * (abs(amount) * 1000000)::HUGEINT + paid_lines)
        // nullif(2 * paid_lines, 0)))::DECIMAL(30, 0) * 0.000001) AS share
FROM {{order_tenders}}
