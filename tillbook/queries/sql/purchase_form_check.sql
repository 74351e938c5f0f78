WITH masters AS {{keyed_masters}},
lines AS (
    SELECT file_name, count(*) AS n, bool_or(product_id IS NULL) AS missing,
        count(DISTINCT sku) < n AS repeated,
        bool_or(numbers[3] IS NULL OR numbers[4] IS NULL) AS bad_number
    FROM {{sheet_lines}}
    WHERE kind = 'purchase'
    GROUP BY 1
), forms AS (
    SELECT file_name, first_date AS po_date,
        (SELECT min(record_id) FROM masters m
            WHERE m.kind = 'supplier' AND name_key = upper(header[2])) AS supplier_id,
        (SELECT min(record_id) FROM masters m
            WHERE m.kind = 'branch' AND name_key = upper(header[3])) AS branch_id,
        if(header[4] IS NULL, 0, fourth_number)::DECIMAL(18, 6) AS vat_pct,
        coalesce(upper(header[5]), '') AS currency
    FROM {{sheet_files}}
    WHERE kind = 'purchase'
)
SELECT forms.*, coalesce(n, 0) AS n_lines, CASE
    WHEN missing THEN 'missing_sku'
    WHEN repeated THEN 'duplicate_sku'
    WHEN branch_id IS NULL THEN 'unknown_branch'
    WHEN supplier_id IS NULL THEN 'unknown_supplier'
    WHEN vat_pct IS NULL OR bad_number THEN 'bad_number'
    WHEN po_date IS NULL THEN 'bad_date'
    WHEN n IS NULL THEN 'no_lines'
    ELSE 'accepted' END AS verdict
FROM forms LEFT JOIN lines USING (file_name)
