WITH details AS (
    SELECT d.*, doc_date, destination_branch_id,
        sum(greatest(d.qty, 0)) OVER (PARTITION BY d.product_id, location_id ORDER BY ref_line_id)
            AS wanted_through
    FROM {{transfer_dispatch_job}} d JOIN {{transfer_import_job}} ON line_id = ref_line_id
), layers AS (
    SELECT *, sum(qty) OVER (
        PARTITION BY product_id, location_id ORDER BY stock_date, layer_id NULLS LAST, ref_line_id
    ) AS there_through
    FROM (
        SELECT * FROM cost_layers WHERE qty > 0
        UNION ALL BY NAME
        SELECT product_id, location_id, doc_date::TIMESTAMP AS stock_date, ref_line_id,
            -qty AS qty, unit_cost
        FROM details
        WHERE qty < 0
    )
), taken AS (
    SELECT d.ref_line_id, there_through, stock_date, coalesce(l.unit_cost, 0) AS unit_cost,
        least(wanted_through, there_through)
            - greatest(wanted_through - d.qty, there_through - l.qty) AS piece
    FROM details d JOIN layers l USING (product_id, location_id)
    WHERE piece > 0
), pieces AS (
    SELECT * FROM taken
    UNION ALL BY NAME
    SELECT ref_line_id, d.unit_cost, qty - coalesce(sum(piece), 0) AS piece
    FROM details d LEFT JOIN taken USING (ref_line_id)
    GROUP BY ref_line_id, d.unit_cost, qty
)
SELECT ref_line_id,
    row_number() OVER (PARTITION BY ref_line_id ORDER BY there_through NULLS LAST)::INT AS piece_no,
    delivery_number, product_id, location_id, destination_branch_id, stock_date,
    piece::DECIMAL(18, 6) AS qty, p.unit_cost::DECIMAL(38, 6) AS unit_cost,
    stock_date IS NOT NULL AS covered
FROM pieces p JOIN details USING (ref_line_id)
WHERE piece > 0
