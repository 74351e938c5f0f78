SELECT so_number AS trans_num, sales_date AS doc_date, customer_id, tender_net AS amount,
    3::BIGINT AS status
FROM {{numbered_store_days}}
WHERE tender_net > 0
