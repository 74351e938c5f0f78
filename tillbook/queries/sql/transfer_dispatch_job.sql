WITH demand AS (
    SELECT *, origin_location_id AS location_id, trunc(qty) AS n,
        min(line_id) OVER (PARTITION BY trans_num) AS first_line_id
    FROM {{transfer_import_job}}
), layers AS (
    SELECT *, trunc(coalesce(qty, 0)) AS q, coalesce(unit_cost, 0) AS c FROM cost_layers
)
SELECT file_name, row_no,
    printf('TRGDV2403%04d', dense_rank() OVER (ORDER BY first_line_id) + coalesce((
        SELECT last_counter FROM {{last_document_numbers}}
        WHERE prefix = 'TRGDV' AND period = '2403'
    ), 0)) AS delivery_number,
    trans_num AS ref_num, line_id AS ref_line_id, location_id, product_id, qty,
    0::DECIMAL(18, 6) AS received_qty, coalesce(cost, 999.12) AS unit_cost,
    cost IS NULL AS cost_is_fallback
FROM demand LEFT JOIN {{fifo_costs}} USING (product_id, location_id, n)
