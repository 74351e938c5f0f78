-- Quotients are rounded on scaled integers, because DuckDB divides decimals as doubles.
WITH sums AS (
    SELECT sales_date, branch_id, product_id, pos_product_id,
        location_id, customer_id, customer_location_id,
        ((sum(subtotal_detail) - sum(tax_amount)) * 100000000)::HUGEINT AS a,
        (sum(quantity) * 1000000)::HUGEINT AS b,
        sum(quantity) AS qty,
        round(sum(subtotal_detail), 2) AS gross_total,
        round(coalesce(sum(amount_point), 0), 2) AS points,
        round(coalesce(sum(amount_voucher), 0), 2) AS vouchers
    FROM {{matched_lines}}
    WHERE is_postable
    GROUP BY ALL
)
SELECT sales_date, branch_id, product_id, pos_product_id,
    location_id, customer_id, customer_location_id,
    (sign(a) * sign(b) * ((2 * abs(a) + abs(b)) // nullif(2 * abs(b), 0)))::DECIMAL(35, 0) * 0.01
        AS unit_price,
    qty, gross_total, points, vouchers
FROM sums
