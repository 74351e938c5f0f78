WITH sums AS (
    SELECT sales_date, branch_id, count(*) AS n_lines, sum(points) + sum(vouchers) AS tenders,
        sum(gross_total) AS gross, sum(coalesce(unit_price, 0) * qty) AS net_total
    FROM {{daily_store_sales}}
    GROUP BY ALL
), evened AS (
    SELECT *, CASE
        WHEN abs(tenders - trunc(tenders)) = 0.5 AND trunc(tenders)::HUGEINT % 2 = 0
        THEN trunc(tenders) ELSE round(tenders) END::HUGEINT AS whole
    FROM sums
)
SELECT sales_date, branch_id, n_lines, tenders, gross - tenders AS grand_total,
    (sign(whole) * ((20000 * abs(whole) + 111) // 222))::DECIMAL(35, 0) * 0.01 AS tender_net,
    net_total, (net_total - tender_net) * 1.11 AS invoice_total,
    invoice_total - grand_total AS invoice_gap
FROM evened
