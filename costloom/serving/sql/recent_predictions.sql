-- uses: flat_log
SELECT
    series_id, age::INT AS recency_rank, prediction_id, prediction_timestamp_utc, status,
    if(isfinite(input), input, NULL) AS estimated_cost_index,
    forecast AS predicted_next_hour_cost, observed AS actual_next_hour_cost, model_version
FROM flat_log
WHERE age <= 100
