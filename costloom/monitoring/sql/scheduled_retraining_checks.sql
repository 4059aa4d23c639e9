-- uses: flat_log, inputs_against_bins, read_profiles
WITH checks AS (
    SELECT
        series_id,
        unnest(generate_series(
            time_bucket(INTERVAL 6 HOUR, min(prediction_timestamp_utc)), max(prediction_timestamp_utc), INTERVAL 6 HOUR
        )) + INTERVAL 6 HOUR AS checked_at
    FROM flat_log
    GROUP BY series_id
),
shares AS (
    SELECT series_id, checked_at, count(hit) AS n, greatest(avg(hit), 1e-6) AS p, greatest(expected_proportion, 1e-6) AS e
    FROM (
        FROM checks JOIN inputs_against_bins USING (series_id)
        WHERE prediction_timestamp_utc < checked_at
        QUALIFY dense_rank() OVER (PARTITION BY series_id, checked_at ORDER BY age) <= 1000
    )
    GROUP BY series_id, checked_at, bin_index, expected_proportion
),
drift AS (
    SELECT series_id, checked_at, n, sum((p - e) * ln(p / e)) AS stability FROM shares GROUP BY ALL
),
errors AS (
    SELECT series_id, checked_at, count(*) AS completed, avg(abs(miss)) AS mae
    FROM (
        FROM checks JOIN flat_log USING (series_id)
        WHERE prediction_timestamp_utc < checked_at AND observed_at < checked_at AND miss IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY series_id, checked_at ORDER BY age) <= 1000
    )
    GROUP BY ALL
)
SELECT
    series_id,
    checked_at,
    if(n > 0 AND n >= minimum_samples, stability, NULL) AS psi,
    mae,
    CASE
        WHEN problem IS NOT NULL THEN 'unavailable'
        WHEN psi IS NULL THEN 'insufficient_data'
        WHEN psi < moderate THEN 'stable'
        WHEN psi < significant THEN 'moderate'
        ELSE 'significant'
    END AS drift_status,
    CASE
        WHEN (isfinite(production_test_mae) AND production_test_mae > 0) IS NOT TRUE THEN 'unavailable'
        WHEN coalesce(completed, 0) < 30 THEN 'insufficient_data'
        WHEN mae > 1.2 * production_test_mae THEN 'degraded'
        ELSE 'stable'
    END AS performance_status,
    CASE
        WHEN drift_status = 'significant' OR performance_status = 'degraded' THEN 'trigger_retraining'
        WHEN drift_status = 'moderate' THEN 'monitor_closely'
        WHEN 'stable' IN (drift_status, performance_status) THEN 'no_retraining'
        ELSE 'wait_for_data'
    END AS decision
FROM checks
JOIN deployments USING (series_id)
JOIN read_profiles USING (series_id)
LEFT JOIN drift USING (series_id, checked_at)
LEFT JOIN errors USING (series_id, checked_at)
