WITH promotions AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY row_no) - 1 AS n_before
    FROM (FROM {{promotion_special_prices}} UNION ALL BY NAME FROM {{promotion_buy_get}})
)
SELECT file_name, row_no, (n_before // 100 + 1)::INT AS batch_no,
    (n_before % 100 + 1)::INT AS item_no, promotion_title, promotion_type, item, quantity, amount,
    description, priority, strftime(start_date, '%m/%d/%Y') AS start_date,
    strftime(end_date, '%m/%d/%Y') AS end_date, outlets AS outlet_visibility,
    if(time_ranges = '', NULL, weekdays) AS valid_weekdays, nullif(time_ranges, '') AS range_time,
    'true' AS allow_multiply
FROM promotions JOIN {{promotion_campaigns}} USING (file_name)
