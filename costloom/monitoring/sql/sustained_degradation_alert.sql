-- uses: rolling_forecast_error
WITH compared AS (
    SELECT *, avg(absolute_error) OVER (PARTITION BY series_id) AS reference_mae, rolling_mae > 1.2 * reference_mae AS above
    FROM rolling_forecast_error
),
streaks AS (
    SELECT *, sum(above::INT) OVER (PARTITION BY series_id ORDER BY time_bucket ROWS 5 PRECEDING) = 6 AS alert
    FROM compared
)
SELECT
    series_id,
    reference_mae,
    1.2 * reference_mae AS mae_threshold,
    count(*) FILTER (above) AS hours_above,
    count(*) FILTER (alert) AS alert_hours,
    bool_or(alert) AS degraded,
    min(time_bucket) FILTER (alert) AS first_alert_time,
    arg_min(rolling_mae, time_bucket) FILTER (alert) AS first_alert_mae
FROM streaks
GROUP BY series_id, reference_mae
