-- uses: read_requests
SELECT request_id, error_message IS NULL AS passed, checked_feature_count, error_message, unexpected_features
FROM (
    SELECT
        request_id,
        (document IS NOT NULL)::INT AS checked_feature_count,
        CASE
            WHEN document IS NULL THEN 'Input features must be a dictionary.'
            WHEN kind IS NULL THEN 'Missing required features: estimated_cost_index'
            WHEN cost IS NULL THEN 'estimated_cost_index must be numeric.'
            WHEN NOT isfinite(cost) THEN 'estimated_cost_index must be finite.'
            WHEN cost < 0 THEN 'estimated_cost_index must be greater than or equal to 0.0.'
        END AS error_message,
        coalesce(list_filter(json_keys(document), lambda key: key <> 'estimated_cost_index'), []) AS unexpected_features
    FROM read_requests
)
