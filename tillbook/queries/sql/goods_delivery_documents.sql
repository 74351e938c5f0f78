SELECT invoice_number AS delivery_number, line_no, do_number AS ref_num,
    'Sales Delivery' AS trans_type, doc_date, location_id, customer_id AS subject_id, product_id,
    qty, qty AS received_qty, unit_cost, 3::BIGINT AS head_status, 1::BIGINT AS detail_status
FROM {{numbered_sales}}
JOIN {{fifo_sales_cost}} USING (sales_date, branch_id, product_id, pos_product_id, qty)
