WITH landed AS {{landed_orders}},
payments AS (
    SELECT response_id, order_no, t ->> 'gateway' AS gateway,
        CASE WHEN regexp_full_match(t ->> 'amount', '-?\d+(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(t ->> 'amount' AS DECIMAL(18, 6)) END AS amount
    FROM (SELECT *, unnest(json_extract(o, '$.transactions[*]')) AS t FROM landed)
), sums AS (
    SELECT response_id, order_no,
        sum(amount) FILTER (gateway = 'points') AS by_points,
        sum(amount) FILTER (gateway = 'voucher') AS by_voucher
    FROM payments
    GROUP BY ALL
), paid AS (
    SELECT response_id, order_no,
        count(*) FILTER (line_no > 0 AND amounts['base_price'] > 1)::INT AS paid_lines
    FROM {{landed_records}}
    GROUP BY ALL
)
SELECT response_id, order_no, order_id,
    coalesce(by_points, 0) AS points, coalesce(by_voucher, 0) AS vouchers, paid_lines,
    if(paid_lines = 0, points + vouchers, 0) AS lost_amount
FROM landed JOIN paid USING (response_id, order_no) LEFT JOIN sums USING (response_id, order_no)
