-- uses: split_values
SELECT
    series_id, split_name, feature, count(*) AS sample_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS minimum, max(x) AS maximum
FROM split_values
GROUP BY ALL
