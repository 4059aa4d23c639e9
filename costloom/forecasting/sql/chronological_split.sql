-- uses: split_hours
SELECT
    series_id, split_name, count(*) AS sample_count, min(time_bucket) AS first_hour,
    max(time_bucket) AS last_hour, max(hour_count) - 2 AS total_samples
FROM split_hours
GROUP BY ALL
