WITH documents AS (
    SELECT sales_date, branch_id, n_lines, tender_net,
        unnest(['sales_order', 'delivery_order', 'goods_delivery', 'invoice', 'customer_expense'])
            AS doc_kind,
        unnest([so_number, do_number, invoice_number, invoice_number, so_number]) AS trans_num,
        unnest([4, 5, 4, 3, 3])::BIGINT AS status
    FROM {{numbered_store_days}}
)
SELECT doc_kind, trans_num, sales_date, branch_id, status,
    if(doc_kind = 'customer_expense', 0, n_lines) AS n_details
FROM documents
WHERE doc_kind <> 'customer_expense' OR tender_net > 0
