WITH sent AS {{transfer_dispatch_job}}, received AS (
    SELECT ref_line_id, piece_no, p.product_id,
        coalesce(nullif(destination_location_id, -1), (
            SELECT coalesce(min(record_id) FILTER (record_code = '001'), min(record_id))
            FROM master_records
            WHERE kind = 'location' AND parent_id = p.destination_branch_id
        )) AS location_id,
        coalesce(stock_date, TIMESTAMP '2024-03-11') AS stock_date, p.qty, p.unit_cost
    FROM {{transfer_approval_job}} p JOIN {{transfer_import_job}} ON line_id = ref_line_id
), balances AS (
    SELECT product_id, location_id, sum(in_qty) - sum(out_qty) AS on_hand
    FROM (
        SELECT product_id, location_id, in_qty, out_qty FROM stock_ledger
        UNION ALL SELECT product_id, location_id, 0, qty FROM sent
        UNION ALL SELECT product_id, location_id, qty, 0 FROM received
    )
    GROUP BY ALL
)
SELECT ref_line_id, piece_no,
    (SELECT coalesce(max(layer_id), 0) FROM cost_layers) + (SELECT count(*) FROM sent WHERE qty < 0)
        + row_number() OVER (ORDER BY ref_line_id, piece_no) AS layer_id,
    product_id, location_id, stock_date, qty, unit_cost::DECIMAL(18, 6) AS unit_cost, on_hand
FROM received JOIN balances USING (product_id, location_id)
