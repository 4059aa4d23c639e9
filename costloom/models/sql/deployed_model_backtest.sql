-- uses: split_hours, telemetry_forecasts
WITH tested AS (
    SELECT series_id, time_bucket, estimated_cost_index, target_next_hour_cost AS target
    FROM split_hours
    WHERE split_name = 'test'
),
forecasts AS (
    SELECT series_id, 'champion' AS model_role, target, intercept + slope * estimated_cost_index AS forecast
    FROM tested JOIN deployments USING (series_id)
    UNION ALL
    SELECT series_id, 'telemetry', target, forecast
    FROM tested JOIN telemetry_forecasts USING (series_id, time_bucket)
)
SELECT
    series_id,
    model_role,
    count(*) AS sample_count,
    count(*) - count(*) FILTER (isfinite(forecast) AND forecast >= 0) AS invalid_predictions,
    if(invalid_predictions = 0, avg(abs(target - forecast)), NULL) AS mae,
    if(invalid_predictions = 0, sqrt(avg((target - forecast) ** 2)), NULL) AS rmse,
    if(invalid_predictions = 0, round(avg(target - forecast), 9), NULL) AS bias
FROM forecasts
GROUP BY series_id, model_role
