-- Each order of a readable page. Element 1 of "records" is the order; the others are its lines.
WITH pages AS (
    SELECT response_id, request_day, json_extract(content, '$.orders[*]') AS orders
    FROM {{response_objects}}
    WHERE endpoint = 'orders' AND http_status = 200
), landed AS (
    SELECT response_id, request_day,
        generate_subscripts(orders, 1)::INT AS order_no, unnest(orders) AS o
    FROM pages
), parts AS (
    SELECT *, list_prepend(o, json_extract(o, '$.order_details[*]')) AS records,
        list_transform([o ->> 'order_date', o ->> 'modified_at'], lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                AND t >= '0001'
            THEN try_cast(t AS TIMESTAMP) END) AS times
    FROM landed
)
SELECT response_id, order_no, request_day, o, records, o ->> 'order_id' AS order_id,
    times[1] AS order_date, times[2] AS modified_at, (len(records) - 1)::INT AS n_lines
FROM parts
