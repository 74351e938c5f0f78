WITH promotions AS (
    SELECT *, list_transform(outlets, lambda name: upper(name)) AS stores,
        list_transform(time_ranges, lambda ends: list_transform(ends, lambda t:
            CASE WHEN regexp_full_match(t, '([01]?\d|2[0-3]):[0-5]\d') THEN lpad(t, 5, '0') END
        )) AS hours
    FROM {{promotion_special_prices}} JOIN {{campaign_lists}} USING (file_name)
), sold AS (
    SELECT file_name, row_no, l.quantity, subtotal_detail
    FROM promotions JOIN order_lines l ON upper(rtrim(sku, ' ')) = upper(item)
    WHERE base_price > 1 AND order_date::DATE BETWEEN start_date AND end_date
        AND list_contains(stores, upper(rtrim(outlet_name, ' ')))
        AND (hours = [] OR (
            (weekdays = [] OR list_contains(weekdays, dayname(order_date)))
            AND len(list_filter(hours, lambda h:
                strftime(order_date, '%H:%M') BETWEEN h[1] AND h[2])) > 0
        ))
)
SELECT file_name, row_no, count(sold.quantity) AS n_lines, coalesce(sum(sold.quantity), 0) AS qty,
    coalesce(sum(subtotal_detail), 0) AS gross_total
FROM promotions LEFT JOIN sold USING (file_name, row_no)
GROUP BY ALL
