WITH requests AS (
    SELECT sku AS supplier_name, count(*) AS n_requests, min((file_name, row_no)) AS first_request
    FROM {{sheet_lines}}
    WHERE kind = 'supplier' AND sku <> ''
    GROUP BY 1
), matched AS (
    SELECT *, (
        SELECT min(record_id) FROM {{keyed_masters}}
        WHERE kind = 'supplier' AND name_key = supplier_name
    ) AS known_id
    FROM requests
)
SELECT supplier_name, coalesce(known_id, (SELECT coalesce(max(record_id), 0) FROM master_records)
        + row_number() OVER (PARTITION BY known_id ORDER BY first_request)) AS supplier_id,
    known_id IS NULL AS inserted, n_requests
FROM matched
