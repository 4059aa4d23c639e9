-- uses: read_requests
WITH judged AS (
    SELECT
        *,
        intercept + slope * cost AS forecast,
        sha256('request' || chr(31) || request_id) AS digest,
        CASE
            WHEN model_version IS NULL THEN 'no_deployment'
            WHEN NOT coalesce(isfinite(cost) AND cost >= 0, false) THEN 'invalid_input'
            WHEN NOT (isfinite(forecast) AND forecast >= 0) THEN 'invalid_prediction'
            ELSE 'scored'
        END AS outcome
    FROM read_requests
    LEFT JOIN deployments USING (series_id)
),
answers AS (
    SELECT
        request_id, cost AS current_hour_cost, forecast AS predicted_next_hour_cost,
        registered_model, model_alias, model_version,
        '1_hour' AS forecast_horizon, 'awaiting_actual' AS status,
        format('{}-{}-8{}-a{}-{}', digest[1:8], digest[9:12], digest[13:15], digest[16:18], digest[19:30]) AS prediction_id
    FROM judged
    WHERE outcome = 'scored'
)
SELECT request_id, series_id, outcome, answers.* EXCLUDE (request_id)
FROM judged
LEFT JOIN answers USING (request_id)
