-- The cost of each distinct row of "demand" (n units) that "layers" (q units at cost c) can cover.
WITH stacked AS (
    SELECT *, coalesce(sum(q) OVER older, 0) AS older_qty,
        coalesce(sum(q::DECIMAL(20, 6) * c) OVER older, 0) AS older_value
    FROM layers
    WINDOW older AS (
        PARTITION BY product_id, location_id ORDER BY stock_date, layer_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), stopping AS (
    SELECT *, older_value + (n - older_qty) * c AS taken,
        trunc(taken)::HUGEINT * 1000000000000 + ((taken - trunc(taken)) * 1000000000000)::HUGEINT
            AS a,
        (n * 1000000)::HUGEINT AS b
    FROM (SELECT DISTINCT product_id, location_id, n::DECIMAL(38, 6) AS n FROM demand)
    JOIN stacked USING (product_id, location_id)
    WHERE trunc(q) >= trunc(n - older_qty)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, location_id, n ORDER BY stock_date, layer_id) = 1
)
SELECT product_id, location_id, n, CASE
    WHEN older_qty = 0 AND q >= n THEN c
    WHEN n > 0 THEN (sign(a) * ((2 * abs(a) + b) // (2 * b)))::DECIMAL(31, 0) * 0.000001
    END AS cost
FROM stopping
