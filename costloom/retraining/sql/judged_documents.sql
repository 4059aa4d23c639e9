SELECT
    series_id,
    prediction_id AS raw_id,
    regexp_replace(prediction_id, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed_id,
    prediction_timestamp_utc,
    prediction_log.input_features.estimated_cost_index AS input,
    actual.actual_next_hour_cost AS target,
    model.version AS logged_version,
    CASE
        WHEN status IS DISTINCT FROM 'completed' THEN 'incomplete_status'
        WHEN logged_version IS DISTINCT FROM regexp_replace(model_version, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            THEN 'model_version_mismatch'
        WHEN data_quality.passed IS NOT TRUE THEN 'data_quality_failed'
        WHEN trimmed_id = '' THEN 'invalid_prediction_id'
        WHEN prediction_timestamp_utc IS NULL THEN 'invalid_timestamp'
        WHEN (isfinite(input) AND input >= 0) IS NOT TRUE THEN 'invalid_feature'
        WHEN (isfinite(target) AND target >= 0) IS NOT TRUE THEN 'invalid_target'
    END AS reason
FROM prediction_log
JOIN deployments USING (series_id)
