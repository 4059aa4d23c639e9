-- uses: latest_hour_features, telemetry_forecasts, telemetry_coefficients
SELECT
    series_id,
    CASE
        WHEN telemetry_model IS NULL THEN 'no_model'
        WHEN fits IS NULL THEN 'contract_mismatch'
        WHEN latest.time_bucket IS NULL THEN 'bad_hours'
        WHEN isfinite(forecast) AND forecast >= 0 THEN 'scored'
        ELSE 'invalid_prediction'
    END AS outcome,
    if(outcome = 'scored', latest.time_bucket, NULL) AS time_bucket,
    if(outcome = 'scored', forecast, NULL) AS predicted_next_hour_cost,
    if(outcome = 'scored', telemetry_model.model_version, NULL) AS model_version,
    if(outcome = 'scored', '1_hour', NULL) AS forecast_horizon
FROM deployments
LEFT JOIN (SELECT DISTINCT series_id, true AS fits FROM telemetry_coefficients) USING (series_id)
LEFT JOIN latest_hour_features AS latest USING (series_id)
LEFT JOIN telemetry_forecasts USING (series_id, time_bucket)
