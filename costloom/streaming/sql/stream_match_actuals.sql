-- uses: checked_reports
SELECT
    prediction_id,
    series_id,
    if(report_id IS NULL, 'awaiting_actual', 'completed') AS status,
    prediction.predicted_next_hour_cost AS predicted_next_hour_cost,
    reported AS actual_next_hour_cost,
    if(isfinite(predicted_next_hour_cost), abs(reported - predicted_next_hour_cost), NULL) AS absolute_error,
    received_at
FROM prediction_log AS log
LEFT JOIN (FROM checked_reports WHERE problem IS NULL)
    ON addressee = prediction_id
    AND received_at BETWEEN prediction_timestamp_utc AND prediction_timestamp_utc + INTERVAL 3 HOUR
WHERE log.status = 'awaiting_actual' AND prediction_timestamp_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY received_at, report_id) = 1
