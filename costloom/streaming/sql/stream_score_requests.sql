-- uses: read_requests
SELECT
    request_id, series_id, received_at, cost AS current_hour_cost,
    intercept + slope * cost AS predicted_next_hour_cost, model_version, 'awaiting_actual' AS status
FROM read_requests
JOIN deployments USING (series_id)
WHERE isfinite(cost) AND cost >= 0 AND isfinite(predicted_next_hour_cost) AND predicted_next_hour_cost >= 0
