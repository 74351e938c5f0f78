WITH needs AS (
    SELECT branch_id, product_id, location_id, count(DISTINCT sales_date) AS short_days,
        sum(qty) - any_value(on_hand) AS shortfall
    FROM {{stock_shortages}}
    GROUP BY ALL
), supplied AS (
    SELECT branch_id, product_id, short_days, shortfall,
        (SELECT coalesce(sum(qty), 0) FROM {{pending_transfer_report}} t
            WHERE t.product_id = n.product_id AND t.destination_branch_id = n.branch_id
        ) AS inbound_qty,
        (SELECT coalesce(sum(on_hand), 0)
            FROM {{stock_on_hand}} b JOIN master_records ON record_id = b.location_id
            WHERE kind = 'location' AND parent_id = n.branch_id AND b.location_id <> n.location_id
                AND b.product_id = n.product_id AND on_hand > 0
        ) AS other_stock
    FROM needs n
)
SELECT *, inbound_qty + other_stock >= shortfall AS covered
FROM supplied
