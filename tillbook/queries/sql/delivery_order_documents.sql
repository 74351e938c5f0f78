SELECT do_number, so_number, doc_date, doc_date AS due_date, branch_id, location_id,
    customer_location_id, grand_total, do_number || ' - ' || doc_date AS notes,
    3::BIGINT AS status, count(*) AS n_details, sum(qty) AS total_qty
FROM {{numbered_sales}}
GROUP BY ALL
