WITH series (prefix, period_digits, width) AS (
    VALUES ('TRSO', 6, 4), ('TRDO', 4, 7), ('TR', 6, 7), ('TRPO', 4, 7), ('TRPT', 4, 7),
        ('TRGDV', 4, 4)
), counters AS (
    SELECT prefix, width, substr(trans_num, length(prefix) + 1, period_digits) AS period,
        count(*) AS n_documents,
        max(substr(trans_num, length(prefix) + period_digits + 1)::BIGINT) AS last_counter
    FROM document_heads
    JOIN series ON regexp_full_match(trans_num, prefix || '\d{' || period_digits || '}\d{1,12}')
    GROUP BY ALL
)
SELECT prefix, period, n_documents, last_counter,
    prefix || period || printf('%0' || width || 'd', last_counter + 1) AS next_number
FROM counters
