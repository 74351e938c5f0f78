WITH lines AS (
    SELECT file_name, row_no, sku, coalesce(upper(texts[2]), '') AS product_name,
        if(texts[3] IS NULL, 0, numbers[3])::DECIMAL(18, 6) AS price,
        coalesce(upper(texts[4]), '') AS group_text, coalesce(upper(texts[5]), '') AS pos_type
    FROM {{sheet_lines}}
    WHERE kind = 'product'
)
SELECT *, (
        SELECT min(record_id) FROM master_records
        WHERE kind = 'product_group' AND ends_with(upper(rtrim(record_name, ' ')), group_text)
    ) AS group_id,
    sku <> '' AND product_name <> '' AS usable
FROM lines
