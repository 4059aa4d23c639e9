-- uses: checked_reports
SELECT
    prediction_id,
    series_id,
    if(report_id IS NULL, status, 'completed') AS status,
    prediction.predicted_next_hour_cost AS predicted_next_hour_cost,
    coalesce(reported, actual.actual_next_hour_cost) AS actual_next_hour_cost,
    if(isfinite(predicted_next_hour_cost) AND isfinite(actual_next_hour_cost),
       abs(actual_next_hour_cost - predicted_next_hour_cost), NULL) AS absolute_error,
    coalesce(received_at, actual.received_timestamp_utc) AS received_timestamp_utc,
    report_id IS NOT NULL AS updated
FROM prediction_log
LEFT JOIN (FROM checked_reports WHERE problem IS NULL)
    ON addressee = if(status = 'awaiting_actual', prediction_id, NULL)
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY received_at, report_id) = 1
