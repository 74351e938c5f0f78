SELECT product_id, location_id, coalesce(sum(in_qty) - sum(out_qty), 0) AS on_hand,
    count(*) AS n_movements
FROM stock_ledger
GROUP BY ALL
