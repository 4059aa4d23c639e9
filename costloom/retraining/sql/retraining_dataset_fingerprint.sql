-- uses: retraining_dataset
SELECT
    series_id,
    count(prediction_id) AS record_count,
    sha256(coalesce(string_agg(
        printf(
            '%s|%s+00:00|%.17g|%.17g|%s',
            prediction_id, replace(strftime(prediction_timestamp_utc, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''),
            estimated_cost_index, actual_next_hour_cost, records.model_version
        ),
        chr(10) ORDER BY prediction_timestamp_utc, prediction_id
    ), '')) AS fingerprint
FROM deployments
LEFT JOIN retraining_dataset AS records USING (series_id)
GROUP BY series_id
