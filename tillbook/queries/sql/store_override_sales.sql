WITH pilot AS (
    SELECT * FROM {{store_accounts}} WHERE upper(rtrim(branch_name, ' ')) = 'TOKOVA PILOT'
), sales AS (
    SELECT sales_date, branch_id, location_id, customer_id, customer_location_id,
        upper(rtrim(branch_name, ' ')) AS store, product_id, pos_product_id,
        sum(quantity) AS qty, round(sum(subtotal_detail), 2) AS gross_total
    FROM {{matched_lines}}
    WHERE is_waiting AND store <> 'TOKOVA PILOT' AND product_id IS NOT NULL
        AND location_id IS NOT NULL AND customer_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT sales_date, s.branch_id AS source_branch_id,
    coalesce(p.branch_id, s.branch_id) AS branch_id,
    coalesce(p.location_id, s.location_id) AS location_id,
    coalesce(p.customer_id, s.customer_id) AS customer_id, s.customer_location_id,
    count(*) AS n_lines, sum(qty) AS qty, sum(gross_total) AS gross_total
FROM sales s LEFT JOIN pilot p ON s.store = 'TOKOVA ANNEX'
GROUP BY 1, 2, 3, 4, 5, 6
