WITH answers AS (
    SELECT *, json_extract(content, '$.promotions[*]') AS items
    FROM {{response_objects}}
    WHERE endpoint = 'create_promotions'
), elements AS (
    SELECT response_id, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM answers
)
SELECT response_id, coalesce(place, 0)::INT AS item_no, item ->> 'promotion_id' AS promotion_id,
    item ->> 'promotion_title' AS promotion_title,
    MAP {'true': true, 'false': false}[(item -> 'is_active')::VARCHAR] AS is_active,
    MAP {'true': true, 'false': false}[(item -> 'is_success')::VARCHAR] AS is_success,
    if(place IS NULL, content, item) ->> 'error_message' AS error_message,
    coalesce((content -> 'status')::VARCHAR = 'true', false)
        AND coalesce(content ->> 'error_message', '') = '' AS batch_ok
FROM answers LEFT JOIN elements USING (response_id)
