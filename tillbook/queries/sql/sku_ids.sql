SELECT nullif(upper(rtrim(sku, ' ')), '') AS sku_key, min(product_id) AS product_id
FROM products
GROUP BY 1
