-- Each landed order as line 0 and each of its lines, with typed amounts and the result of checks.
WITH records AS (
    SELECT response_id, order_no,
        (generate_subscripts(records, 1) - 1)::INT AS line_no, unnest(records) AS r
    FROM {{landed_orders}}
), fields AS (
    SELECT *, unnest(CASE WHEN line_no = 0
        THEN ['total_order_amount', 'discount_percentage', 'total_discount_amount',
            'total_promotion_amount', 'subtotal', 'total_tax_amount',
            'total_additional_final_amount', 'total_additional_subtotal_amount',
            'total_additional_order_amount', 'rounding_amount', 'total_amount', 'total_bonus',
            'buying_price']
        ELSE ['quantity', 'base_price', 'total_order_amount', 'subtotal', 'discount_amount',
            'discount_percentage', 'discount_order_amount', 'tax_percentage', 'tax_amount']
        END) AS field
    FROM records
), typed AS (
    SELECT response_id, order_no, line_no, field, r ->> field AS raw,
        CASE WHEN NOT regexp_full_match(raw, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN NULL
            WHEN field LIKE '%percentage' THEN try_cast(raw AS DECIMAL(5, 2))
            ELSE try_cast(raw AS DECIMAL(18, 6)) END AS amount
    FROM fields
), checked AS (
    SELECT response_id, order_no, line_no, map(list(field), list(amount)) AS amounts,
        bool_or(amount IS NULL AND (
            raw IS NOT NULL OR field NOT IN ('discount_percentage', 'total_bonus'))) AS bad_amount
    FROM typed
    GROUP BY ALL
)
SELECT *, len(list_filter(CASE WHEN line_no = 0
    THEN ['order_id', 'order_reference', 'outlet_id', 'outlet_name', 'outlet_code', 'customer_id',
        'customer_first_name', 'customer_last_name', 'customer_phone_number', 'customer_email']
    ELSE ['order_detail_id', 'product_id', 'product_name', 'sku'] END,
    lambda f: length(r ->> f) >
        CASE f WHEN 'customer_phone_number' THEN 50 WHEN 'product_name' THEN 510 ELSE 100 END
    )) > 0 AS too_long
FROM records JOIN checked USING (response_id, order_no, line_no)
