-- uses: split_hours
SELECT
    series_id,
    time_bucket,
    estimated_cost_index AS predicted_cost,
    target_next_hour_cost AS actual_cost,
    abs(persistence_error) AS absolute_error,
    avg(abs(persistence_error)) OVER last_day AS rolling_mae,
    sqrt(avg(persistence_error ** 2) OVER last_day) AS rolling_rmse
FROM split_hours
WHERE split_name = 'test'
WINDOW last_day AS (PARTITION BY series_id ORDER BY time_bucket ROWS 23 PRECEDING)
