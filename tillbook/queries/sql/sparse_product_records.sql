WITH lines AS (
    SELECT *, texts[1] IS NULL OR texts[3] IS NOT NULL AND numbers[3] IS NULL AS faulty
    FROM {{sheet_lines}}
    WHERE kind IN ('pos_create', 'pos_update')
    QUALIFY NOT if(kind = 'pos_create', bool_or(faulty) OVER (PARTITION BY file_name, kind), faulty)
)
SELECT kind, file_name, row_no,
    row_number() OVER (PARTITION BY file_name, kind ORDER BY row_no)::INT AS item_no,
    texts[1] AS sku, texts[2] AS name, texts[5] AS product_type, numbers[3] AS price,
    true AS continue_selling_when_sold_out, true AS is_active,
    (3 + list_count([texts[2], texts[3], texts[5]]))::INT AS n_keys
FROM lines
