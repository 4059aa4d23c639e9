SELECT
    series_id, prediction_id, prediction_timestamp_utc, status,
    input_features.estimated_cost_index AS input,
    if(isfinite(prediction.predicted_next_hour_cost), prediction.predicted_next_hour_cost, NULL) AS forecast,
    if(isfinite(actual.actual_next_hour_cost), actual.actual_next_hour_cost, NULL) AS observed,
    actual.received_timestamp_utc AS observed_at,
    if(status = 'completed', observed - forecast, NULL) AS miss,
    model.version AS model_version,
    row_number() OVER (
        PARTITION BY series_id ORDER BY prediction_timestamp_utc DESC NULLS LAST, prediction_id DESC
    ) AS age
FROM prediction_log
