WITH lines AS (
    SELECT * EXCLUDE (header),
        (row_number() OVER (PARTITION BY file_name ORDER BY row_no) - 1) // 300 AS part
    FROM {{transfer_form_check}}
    JOIN {{sheet_lines}} USING (file_name)
    JOIN {{sheet_files}} USING (file_name, kind)
    WHERE verdict = 'accepted' AND kind = 'transfer'
)
SELECT file_name, row_no,
    printf('TRPT2403%07d', dense_rank() OVER (ORDER BY file_name, part) + coalesce((
        SELECT last_counter FROM {{last_document_numbers}} WHERE prefix = 'TRPT' AND period = '2403'
    ), 0)) AS trans_num,
    row_number() OVER (ORDER BY file_name, row_no)
        + (SELECT coalesce(max(line_id), 0) FROM transfer_lines) AS line_id,
    doc_date, origin_branch_id, origin_location_id, destination_branch_id, destination_location_id,
    product_id, numbers[3] AS qty, submitter AS notes
FROM lines
