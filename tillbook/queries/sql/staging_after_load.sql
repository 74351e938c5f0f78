SELECT *, false AS is_new FROM order_lines
UNION ALL BY NAME
SELECT *, true AS is_new FROM {{order_ingest_job}}
