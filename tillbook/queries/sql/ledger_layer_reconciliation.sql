SELECT product_id, location_id, coalesce(b.on_hand, 0) AS on_hand,
    coalesce(l.qty, 0) AS layer_qty, coalesce(b.on_hand, 0) - layer_qty AS gap,
    CASE WHEN l.n IS NULL THEN 'ledger' WHEN n_movements IS NULL THEN 'layers' ELSE 'both' END
        AS found_in
FROM {{stock_on_hand}} b
FULL JOIN (
    SELECT product_id, location_id, sum(qty) AS qty, count(*) AS n FROM cost_layers GROUP BY ALL
) l USING (product_id, location_id)
WHERE gap <> 0
