WITH edits AS (
    SELECT * FROM (
        SELECT s.order_id, response_id, order_no, modified_at, outcome
        FROM {{order_intake_status}} s JOIN {{order_page_scan}} USING (response_id, order_no)
        WHERE outcome IN ('new', 'repeated', 'already_staged')
        QUALIFY row_number() OVER (
            PARTITION BY s.order_id ORDER BY modified_at DESC, response_id, order_no) = 1
    )
    WHERE outcome <> 'new'
), edited AS (
    SELECT response_id, order_no, sum(amounts['quantity']) AS qty,
        sum(amounts['subtotal']) AS subtotal,
        sum(if(amounts['base_price'] > 1, share[1], 0)) AS points,
        sum(if(amounts['base_price'] > 1, share[2], 0)) AS vouchers
    FROM {{landed_records}} JOIN {{tender_shares}} USING (response_id, order_no)
    WHERE line_no > 0
    GROUP BY ALL
), staged AS (
    SELECT order_id, count(*) AS n_lines, count(is_sync) > 0 AS is_locked, sum(quantity) AS qty,
        sum(subtotal_detail) AS subtotal, coalesce(sum(amount_point), 0) AS points,
        coalesce(sum(amount_voucher), 0) AS vouchers
    FROM {{staging_after_load}}
    GROUP BY ALL
)
SELECT edits.order_id, response_id, edits.modified_at, if(is_locked, 'locked', 'replaced') AS action,
    staged.n_lines AS n_before, if(is_locked, staged.n_lines, page.n_lines) AS n_after,
    edited.qty - staged.qty AS qty_change, edited.subtotal - staged.subtotal AS subtotal_change,
    edited.points - staged.points AS points_change,
    edited.vouchers - staged.vouchers AS vouchers_change
FROM edits
JOIN staged USING (order_id)
JOIN edited USING (response_id, order_no)
JOIN {{order_page_scan}} page USING (response_id, order_no)
