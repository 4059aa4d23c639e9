-- uses: flat_log
SELECT
    series_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS sample_count,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, round(avg(miss), 9) AS bias
FROM (
    SELECT series_id, miss, date_trunc('hour', prediction_timestamp_utc) - to_hours(unnest(range(24))) AS window_start
    FROM flat_log
    WHERE miss IS NOT NULL AND prediction_timestamp_utc IS NOT NULL
)
GROUP BY series_id, window_start
