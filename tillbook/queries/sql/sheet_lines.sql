SELECT file_name, kind, row_no, texts, numbers, coalesce(upper(texts[1]), '') AS sku, product_id
FROM {{sheet_values}} LEFT JOIN {{sku_ids}} ON sku_key = upper(texts[1])
WHERE list_count(texts) > 0
    AND row_no >= CASE kind WHEN 'purchase' THEN 7 WHEN 'transfer' THEN 7 WHEN 'promotion' THEN 9
        ELSE 2 END
