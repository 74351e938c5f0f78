SELECT file_name, row_no, '0311-' || texts[1] AS promotion_title, 'buy_get' AS promotion_type,
    trigger_sku AS item, 1::DECIMAL(18, 6) AS quantity, texts[1] AS reward_sku,
    texts[1] AS reward_item, 'specific_amount' AS reward_type, 'product' AS reward_source,
    1 AS reward_quantity, 1 AS minimum_order, numbers[4] AS amount
FROM {{campaign_lists}} JOIN {{sheet_lines}} USING (file_name)
WHERE kind = 'promotion' AND verdict = 'accepted' AND sku <> '' AND trigger_sku IS NOT NULL
