SELECT file_name, row_no, '0311-' || texts[1] AS promotion_title, 'product' AS promotion_type,
    texts[1] AS item, 'specific_amount' AS discount_type, numbers[3] AS quantity,
    numbers[4] AS amount
FROM {{campaign_lists}} JOIN {{sheet_lines}} USING (file_name)
WHERE kind = 'promotion' AND verdict = 'accepted' AND sku <> '' AND trigger_sku IS NULL
