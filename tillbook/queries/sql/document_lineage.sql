WITH RECURSIVE walk AS (
    SELECT trans_num, [trans_num] AS path, doc_kind, ref_num FROM document_heads
    UNION ALL
    SELECT w.trans_num, list_append(path, h.trans_num), h.doc_kind, h.ref_num
    FROM walk w JOIN document_heads h ON h.trans_num = w.ref_num
    WHERE NOT list_contains(path, h.trans_num)
), roots AS (
    SELECT * FROM walk w WHERE NOT EXISTS (FROM document_heads h WHERE h.trans_num = w.ref_num)
)
SELECT trans_num, path[-1] AS root_num, r.doc_kind AS root_kind, (len(path) - 1)::INT AS depth,
    CASE WHEN path IS NULL THEN 'cycle' WHEN r.ref_num IS NULL THEN 'complete' ELSE 'dangling' END
        AS ending
FROM document_heads LEFT JOIN roots r USING (trans_num)
