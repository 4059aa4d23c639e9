-- uses: valid_hours
SELECT
    series_id,
    time_bucket,
    estimated_cost_index,
    lag(estimated_cost_index, 1) OVER hours AS cost_lag_1,
    lag(estimated_cost_index, 2) OVER hours AS cost_lag_2,
    lag(estimated_cost_index, 3) OVER hours AS cost_lag_3,
    lag(estimated_cost_index, 6) OVER hours AS cost_lag_6,
    lag(estimated_cost_index, 12) OVER hours AS cost_lag_12,
    lag(estimated_cost_index, 24) OVER hours AS cost_lag_24,
    avg(estimated_cost_index) OVER (hours ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS cost_roll_mean_3,
    avg(estimated_cost_index) OVER (hours ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS cost_roll_mean_6,
    stddev_samp(estimated_cost_index) OVER (hours ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS cost_roll_std_6,
    target_next_hour_cost
FROM valid_hours
WINDOW hours AS (PARTITION BY series_id ORDER BY time_bucket)
QUALIFY hour_number > 24 AND hour_number < hour_count
