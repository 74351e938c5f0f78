WITH counters AS {{last_document_numbers}},
days AS (
    SELECT *, upper(branch_name) AS store_name, strftime(sales_date, '%y%m%d') AS so_period,
        strftime(sales_date, '%y%m') AS do_period, strftime(sales_date, '%Y%m') AS invoice_period
    FROM {{store_day_totals}} JOIN {{store_accounts}} USING (branch_id)
)
SELECT days.*,
    printf('TRSO%s%04d', so_period, coalesce(s.last_counter, 0)
        + row_number() OVER (PARTITION BY so_period ORDER BY sales_date, store_name)) AS so_number,
    printf('TRDO%s%07d', do_period, coalesce(d.last_counter, 0)
        + row_number() OVER (PARTITION BY do_period ORDER BY sales_date, store_name)) AS do_number,
    printf('TR%s%07d', invoice_period, coalesce(i.last_counter, 0)
        + row_number() OVER (PARTITION BY invoice_period ORDER BY sales_date, store_name))
        AS invoice_number
FROM days
LEFT JOIN counters s ON s.prefix = 'TRSO' AND s.period = so_period
LEFT JOIN counters d ON d.prefix = 'TRDO' AND d.period = do_period
LEFT JOIN counters i ON i.prefix = 'TR' AND i.period = invoice_period
