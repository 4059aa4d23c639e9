-- uses: judged_documents
SELECT
    series_id, trimmed_id AS prediction_id, prediction_timestamp_utc, input AS estimated_cost_index,
    target AS actual_next_hour_cost, logged_version AS model_version
FROM judged_documents
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY series_id, trimmed_id ORDER BY prediction_timestamp_utc DESC, raw_id DESC) = 1
