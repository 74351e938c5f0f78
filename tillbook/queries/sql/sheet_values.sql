-- Each sheet row with its cells as trimmed texts, numbers and dates; null where they are none.
SELECT *,
    list_transform(cells, lambda c:
        nullif(regexp_replace(c, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')) AS texts,
    list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, '-?\d{1,12}(\.\d+)?')
        THEN try_cast(t AS DECIMAL(18, 6)) END) AS numbers,
    list_transform(texts, lambda t: CASE WHEN regexp_matches(t, '^\d{4}-\d\d-\d\d') AND t >= '0001'
        THEN try_cast(t[:10] AS DATE) END) AS dates
FROM sheet_rows
