-- uses: judged_documents
SELECT
    series_id,
    count(raw_id) AS total_record_count,
    count(DISTINCT trimmed_id) FILTER (reason IS NULL) AS accepted_record_count,
    total_record_count - accepted_record_count AS rejected_record_count,
    count(*) FILTER (reason = 'incomplete_status') AS incomplete_status,
    count(*) FILTER (reason = 'model_version_mismatch') AS model_version_mismatch,
    count(*) FILTER (reason = 'data_quality_failed') AS data_quality_failed,
    count(*) FILTER (reason = 'invalid_prediction_id') AS invalid_prediction_id,
    count(*) FILTER (reason = 'invalid_timestamp') AS invalid_timestamp,
    count(*) FILTER (reason = 'invalid_feature') AS invalid_feature,
    count(*) FILTER (reason = 'invalid_target') AS invalid_target,
    count(raw_id) FILTER (reason IS NULL) - accepted_record_count AS duplicate_prediction_id,
    accepted_record_count >= 200 AS enough_records
FROM deployments
LEFT JOIN judged_documents USING (series_id)
GROUP BY series_id
