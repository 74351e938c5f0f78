SELECT so_number, line_no,
    row_number() OVER (ORDER BY sales_date, branch_id, line_no) AS detail_id,
    doc_date, branch_id, location_id, customer_id, product_id, qty, price, line_total, grand_total,
    4::BIGINT AS head_status, 3::BIGINT AS detail_status
FROM {{numbered_sales}}
