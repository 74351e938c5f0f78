WITH items AS (
    SELECT DISTINCT order_id, known.product_id
    FROM order_lines JOIN {{sku_ids}} known ON sku_key = upper(rtrim(sku, ' '))
    WHERE base_price > 1 AND quantity > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM items
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS n_together,
        a.n AS n_product, b.n AS n_partner
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, partner_id,
    row_number() OVER (PARTITION BY product_id ORDER BY n_together DESC, partner_id)::INT
        AS partner_rank,
    n_together, n_product, n_partner, n_together / n_product AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM items) / n_partner AS lift
FROM pairs
QUALIFY partner_rank <= 5
