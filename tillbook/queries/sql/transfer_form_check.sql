WITH masters AS {{keyed_masters}},
places AS (
    SELECT b.name_key AS branch, l.name_key AS warehouse,
        b.record_id AS branch_id, l.record_id AS location_id
    FROM masters l JOIN masters b ON b.record_id = l.parent_id
    WHERE l.kind = 'location' AND b.kind = 'branch'
    QUALIFY row_number() OVER (PARTITION BY branch, warehouse ORDER BY location_id) = 1
), lines AS (
    SELECT file_name, kind, count(*) AS n, bool_or(product_id IS NULL) AS missing,
        bool_or(numbers[3] IS NULL) AS bad_number
    FROM {{sheet_lines}}
    GROUP BY ALL
)
SELECT file_name, first_date AS doc_date,
    o.branch_id AS origin_branch_id, o.location_id AS origin_location_id,
    d.branch_id AS destination_branch_id,
    if(o.branch_id <> d.branch_id, -1, d.location_id) AS destination_location_id,
    coalesce(n, 0) AS n_lines, CASE
    WHEN NOT allowed THEN 'not_allowed'
    WHEN o.branch_id IS NULL THEN 'unknown_source'
    WHEN d.branch_id IS NULL THEN 'unknown_destination'
    WHEN missing THEN 'missing_sku'
    WHEN bad_number THEN 'bad_number'
    WHEN doc_date IS NULL THEN 'bad_date'
    WHEN n IS NULL THEN 'no_lines'
    ELSE 'accepted' END AS verdict
FROM {{sheet_files}}
JOIN {{import_permissions}} USING (file_name, kind)
LEFT JOIN lines USING (file_name, kind)
LEFT JOIN places o ON o.branch = upper(header[2]) AND o.warehouse = upper(header[4])
LEFT JOIN places d ON d.branch = upper(header[3]) AND d.warehouse = upper(header[5])
WHERE kind = 'transfer'
