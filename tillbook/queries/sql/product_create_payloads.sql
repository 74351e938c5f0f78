WITH shaped AS (
    SELECT file_name, row_no, shape, p.sku, product_name AS name,
        coalesce(upper(texts[5]), if(shape = 'full', '', NULL)) AS product_type,
        coalesce(numbers[3], if(shape = 'full', 0, NULL))::DECIMAL(18, 6) AS price,
        p.sku AS barcode, true AS taxable,
        if(shape = 'full', 'pcs', NULL) AS unit_of_measurement,
        if(shape = 'full', false, NULL) AS require_shipping
    FROM (SELECT *, unnest(['standard', 'full']) AS shape FROM {{product_import_job}}) p
    JOIN {{sheet_lines}} USING (file_name, row_no)
)
SELECT *, if(shape = 'full', 13, 8 + list_count([product_type, price::VARCHAR]))::INT AS n_keys
FROM shaped
