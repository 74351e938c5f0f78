WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, kind, sku) AS n_alike FROM {{sheet_lines}}
)
SELECT file_name, row_no, 'missing' AS finding, kind, sku, product_id
FROM lines WHERE kind IN ('purchase', 'transfer') AND product_id IS NULL
UNION ALL
SELECT file_name, row_no, 'duplicate', kind, sku, product_id
FROM lines WHERE kind IN ('purchase', 'product') AND sku <> '' AND n_alike > 1
UNION ALL
SELECT file_name, row_no, 'exists', kind, sku, product_id
FROM lines WHERE kind = 'product' AND product_id IS NOT NULL
