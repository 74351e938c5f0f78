WITH lines AS (
    SELECT * FROM {{product_rows_clean}} LEFT JOIN {{sku_ids}} ON sku_key = sku
), files AS (
    SELECT file_name, count(*) FILTER (usable) AS n_usable,
        count(*) FILTER (NOT usable) AS n_skipped, CASE
        WHEN NOT allowed THEN 'not_allowed'
        WHEN n_usable = 0 THEN 'no_lines'
        WHEN bool_or(usable AND product_id IS NOT NULL) THEN 'existing_sku'
        WHEN count(DISTINCT sku) FILTER (usable) < n_usable THEN 'duplicate_sku'
        WHEN bool_or(usable AND group_id IS NULL) THEN 'unknown_group'
        WHEN bool_or(usable AND price IS NULL) THEN 'bad_price'
        END AS refusal
    FROM {{import_permissions}} LEFT JOIN lines USING (file_name)
    WHERE kind = 'product'
    GROUP BY file_name, allowed
), claims AS (
    SELECT file_name, sku FROM lines JOIN files USING (file_name) WHERE usable AND refusal IS NULL
)
SELECT file_name, n_usable, n_skipped, coalesce(refusal, if(file_name IN (
    SELECT late.file_name FROM claims late JOIN claims early USING (sku)
    WHERE early.file_name < late.file_name
), 'claimed_sku', 'accepted')) AS verdict
FROM files
