SELECT product_id, sku, product_name
FROM products
WHERE active AND (
    upper(rtrim(created_by, ' ')) IN ('ERPADMIN', 'IMPORT', 'PURCHASE') AND product_id >= 77471
    OR length(rtrim(sku, ' ')) > 11
)
