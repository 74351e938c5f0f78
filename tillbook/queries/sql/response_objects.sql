SELECT *,
    CASE WHEN json_valid(body) THEN
        CASE WHEN json_type(body::JSON) = 'OBJECT' THEN body::JSON END
    END AS content
FROM pos_responses
