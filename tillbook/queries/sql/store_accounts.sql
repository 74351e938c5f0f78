WITH masters AS {{keyed_masters}},
stores AS (
    SELECT b.record_id AS branch_id, b.record_name AS branch_name,
        b.name_key IN ('TOKOVA PILOT', 'TOKOVA ANNEX') AS skipped,
        (SELECT min(record_id) FROM masters
            WHERE kind = 'location' AND parent_id = b.record_id AND record_code = '001'
        ) AS location_id,
        (SELECT min(record_id) FROM masters
            WHERE kind = 'customer' AND regexp_full_match(record_code, ' *\d+ *')
                AND try_cast(record_code AS BIGINT) = b.record_id
        ) AS customer_id
    FROM masters b
    WHERE b.kind = 'branch' AND contains(b.name_key, 'TOKOVA')
    QUALIFY row_number() OVER (PARTITION BY b.name_key ORDER BY b.record_id) = 1
), addressed AS (
    SELECT *, (
        SELECT min(record_id) FROM masters
        WHERE kind = 'customer_location' AND parent_id = customer_id
    ) AS customer_location_id
    FROM stores
)
SELECT *, NOT skipped AND location_id IS NOT NULL AND customer_id IS NOT NULL
    AND customer_location_id IS NOT NULL AS postable
FROM addressed
