WITH checks AS (
    SELECT response_id, order_no, bool_or(bad_amount) AS bad_amount, bool_or(too_long) AS too_long
    FROM {{landed_records}}
    GROUP BY ALL
), judged AS (
    SELECT response_id, order_no, order_id, CASE
        WHEN NOT coalesce(modified_at::DATE = request_day, false) THEN 'outside_window'
        WHEN n_lines = 0 THEN 'no_lines'
        WHEN coalesce(order_id, '') = '' OR order_date IS NULL THEN 'bad_key'
        WHEN bad_amount THEN 'bad_amount'
        WHEN too_long THEN 'too_long'
        WHEN order_id IN (SELECT order_id FROM order_lines) THEN 'already_staged'
        END AS refusal
    FROM {{landed_orders}} JOIN checks USING (response_id, order_no)
)
SELECT response_id, order_no, order_id, coalesce(refusal, if(
    row_number() OVER (PARTITION BY order_id, refusal ORDER BY response_id, order_no) = 1,
    'new', 'repeated')) AS outcome
FROM judged
