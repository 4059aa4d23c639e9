-- JSON as DuckDB reads it, which also lets NaN and trailing commas through.
WITH objects AS (
    SELECT DISTINCT
        request_id, series_id, received_at,
        CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS document
    FROM score_requests
)
SELECT
    *,
    json_type(document, '$.estimated_cost_index') AS kind,
    if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(document ->> '$.estimated_cost_index' AS DOUBLE), NULL) AS cost
FROM objects
