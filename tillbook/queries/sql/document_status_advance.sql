WITH advanced AS (
    SELECT trans_num, status AS old_status,
        if(status = 3 AND trans_num IN (
            SELECT ref_num FROM document_heads
            WHERE doc_kind = 'goods_delivery' AND upper(rtrim(trans_type, ' ')) = 'SALES DELIVERY'
        ), 5, status) AS new_status
    FROM document_heads
    WHERE doc_kind = 'delivery_order'
)
SELECT *, old_status IS DISTINCT FROM new_status AS changed
FROM advanced
