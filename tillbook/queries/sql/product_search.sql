SELECT *
FROM (
    VALUES ('sku_prefix', 'kx-'), ('sku_contains', '07'), ('name_prefix', 'b'),
        ('name_contains', 'crème'), ('name_contains', '0%'), ('name_contains', 'o_')
) searches (search_mode, term)
JOIN {{product_catalog_export}} ON CASE search_mode
    WHEN 'sku_prefix' THEN starts_with(upper(sku), upper(term))
    WHEN 'sku_contains' THEN contains(upper(sku), upper(term))
    WHEN 'name_prefix' THEN starts_with(upper(product_name), upper(term))
    ELSE contains(upper(product_name), upper(term)) END
