SELECT
    *,
    hour(time_bucket)::INT AS hour,
    (isodow(time_bucket) - 1)::INT AS day_of_week,
    day(time_bucket)::INT AS day_of_month,
    (day_of_week >= 5)::INT AS is_weekend,
    sin(2 * pi() * hour / 24) AS hour_sin,
    cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin,
    cos(2 * pi() * day_of_week / 7) AS dow_cos,
    cpu_mean - lag(cpu_mean) OVER hours AS cpu_change,
    memory_mean_gb - lag(memory_mean_gb) OVER hours AS memory_change,
    disk_activity_kbps - lag(disk_activity_kbps) OVER hours AS disk_change,
    network_activity_kbps - lag(network_activity_kbps) OVER hours AS network_change,
    active_vms - lag(active_vms) OVER hours AS active_vms_change,
    resource_cost_index - lag(resource_cost_index) OVER hours AS resource_cost_change,
    lag(estimated_cost_index) OVER hours AS cost_lag_1
FROM hourly_metrics
WHERE time_bucket IS NOT NULL
WINDOW hours AS (PARTITION BY series_id ORDER BY time_bucket)
