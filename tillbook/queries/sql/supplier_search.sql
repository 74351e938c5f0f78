SELECT term, record_id AS supplier_id, record_name AS supplier_name
FROM (VALUES ('trading'), ('ateliê'), ('%'), ('')) searches (term)
JOIN master_records ON kind = 'supplier' AND contains(upper(record_name), upper(term))
