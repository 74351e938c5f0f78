WITH chosen AS (
    SELECT file_name, po_date, f.currency, rate_id, rate_date,
        if(f.currency = 'IDR', 1, coalesce(r.rate, 0))::DECIMAL(18, 6) AS rate
    FROM {{purchase_form_check}} f
    LEFT JOIN fx_rates r ON upper(rtrim(r.currency, ' ')) = f.currency
        AND f.currency NOT IN ('', 'IDR') AND rate_date <= po_date
    WHERE po_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY rate_date DESC, rate_id DESC) = 1
)
SELECT *, rate = 0 AS rate_missing
FROM chosen
