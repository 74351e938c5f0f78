SELECT *, nullif(upper(rtrim(record_name, ' ')), '') AS name_key
FROM master_records
