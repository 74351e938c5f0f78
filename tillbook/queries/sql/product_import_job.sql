WITH created AS (
    SELECT *, row_number() OVER (ORDER BY file_name, row_no) AS k,
        (SELECT coalesce(max(product_id), 0) FROM products) AS last_product_id
    FROM {{product_rows_clean}}
    JOIN {{product_form_check}} USING (file_name)
    JOIN {{import_permissions}} USING (file_name)
    WHERE usable AND verdict = 'accepted' AND kind = 'product'
)
SELECT file_name, row_no, last_product_id + k AS product_id,
    (SELECT coalesce(max(record_id), 0) FROM master_records) + k AS family_id,
    sku, product_name, group_id,
    (SELECT min(record_id) FROM master_records m WHERE m.kind = 'product_type') AS type_id,
    'RW1-' || product_id || '-1' AS barcode, true AS active, submitter AS created_by
FROM created
