SELECT f.*, printf('TRPO%s%07d', strftime(po_date, '%y%m'), coalesce(last_counter, 0)
    + row_number() OVER (PARTITION BY strftime(po_date, '%y%m') ORDER BY file_name)) AS po_number
FROM {{purchase_form_check}} f
LEFT JOIN {{last_document_numbers}} ON prefix = 'TRPO' AND period = strftime(po_date, '%y%m')
WHERE verdict = 'accepted'
