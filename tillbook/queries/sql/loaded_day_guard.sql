SELECT request_day, count(DISTINCT order_id) AS n_existing, count(order_id) > 0 AS blocked
FROM (
    SELECT DISTINCT request_day FROM pos_responses
    WHERE endpoint = 'orders' AND request_day IS NOT NULL
) LEFT JOIN order_lines ON order_date::DATE = request_day
GROUP BY 1
