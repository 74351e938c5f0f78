WITH events AS (
    SELECT sku_key AS sku, 0 AS turn, 'master' AS kind, product_name AS name
    FROM {{sku_ids}} JOIN products USING (product_id)
    WHERE sku_key IS NOT NULL
    UNION ALL BY NAME
    SELECT upper(sku) AS sku, row_number() OVER (ORDER BY file_name, row_no) AS turn,
        kind, name, price, product_type
    FROM {{sparse_product_records}}
), applied AS (
    SELECT *, count(*) FILTER (kind <> 'pos_update') OVER (PARTITION BY sku ORDER BY turn) AS n_new
    FROM events
    QUALIFY if(kind = 'pos_update', n_new > 0, n_new = 1)
)
SELECT sku, arg_max(name, turn) AS name, arg_max(price, turn) AS price,
    arg_max(product_type, turn) AS product_type, if(min(turn) = 0, 'master', 'created') AS origin,
    count(*) FILTER (kind = 'pos_update') AS n_updates
FROM applied
GROUP BY sku
