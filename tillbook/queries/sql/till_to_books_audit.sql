WITH lines AS (
    SELECT l.sales_date, l.branch_id, l.id, subtotal_detail, changed, f.is_sync AS flag, CASE
        WHEN l.is_sync THEN 'earlier'
        WHEN NOT l.is_sync THEN 'held'
        WHEN base_price <= 1 THEN 'gift'
        WHEN NOT is_postable THEN 'unmatched'
        ELSE 'posted' END AS fate
    FROM {{matched_lines}} l JOIN {{staging_sync_flags}} f USING (id)
), calendar AS (
    SELECT unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS sales_date
    FROM (SELECT DISTINCT date_trunc('month', order_date) AS month FROM order_lines)
), store_days AS (
    SELECT sales_date, branch_id, skipped, postable FROM calendar, {{store_accounts}}
    UNION
    SELECT sales_date, NULL, NULL, NULL FROM lines WHERE branch_id IS NULL
)
SELECT d.sales_date, d.branch_id, CASE
        WHEN d.branch_id IS NULL THEN 'unknown_store'
        WHEN d.skipped THEN 'skipped_store'
        WHEN NOT d.postable THEN 'incomplete_store'
        WHEN count(*) FILTER (fate = 'posted') = 0 THEN 'no_sales'
        ELSE 'posted' END AS outcome,
    count(id) AS n_staged,
    sum(if(fate = 'earlier', subtotal_detail, 0)) AS earlier_total,
    sum(if(fate = 'held', subtotal_detail, 0)) AS held_total,
    sum(if(fate = 'gift', subtotal_detail, 0)) AS gift_total,
    sum(if(fate = 'unmatched', subtotal_detail, 0)) AS unmatched_total,
    sum(if(fate = 'posted', subtotal_detail, 0)) AS posted_total,
    invoice_number, invoice_total,
    count(*) FILTER (changed AND fate <> 'posted') AS n_flagged_unposted,
    count(id) FILTER (flag IS NULL) AS n_waiting
FROM store_days d
LEFT JOIN {{numbered_store_days}} n ON (n.sales_date, n.branch_id) = (d.sales_date, d.branch_id)
LEFT JOIN lines l ON l.sales_date = d.sales_date AND l.branch_id IS NOT DISTINCT FROM d.branch_id
GROUP BY d.sales_date, d.branch_id, d.skipped, d.postable, invoice_number, invoice_total
