WITH stores AS (
    SELECT * FROM master_records WHERE kind = 'branch' AND starts_with(upper(record_name), 'TOKOVA')
)
SELECT line_id, trans_num, h.doc_date, o.record_name AS origin_name, h.destination_branch_id,
    d.record_name AS destination_name, product_id, product_name, qty, notes
FROM document_heads h
JOIN transfer_lines USING (trans_num)
JOIN products USING (product_id)
JOIN stores o ON o.record_id = h.branch_id
JOIN master_records d ON d.kind = 'branch' AND d.record_id = h.destination_branch_id
WHERE h.doc_kind = 'transfer' AND h.status <> 2 AND NOT EXISTS (
    SELECT 1 FROM document_heads g JOIN stores ON record_id = g.branch_id
    WHERE g.doc_kind = 'goods_delivery' AND g.ref_num = h.trans_num
        AND upper(rtrim(g.trans_type, ' ')) = 'TRANSFER REQUEST'
)
