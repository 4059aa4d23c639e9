-- One row per feature of the telemetry models that have the 22 features in order.
SELECT
    series_id,
    telemetry_model.intercept AS model_intercept,
    unnest(range(22)) AS place,
    unnest(telemetry_model.feature_names) AS feature,
    unnest(telemetry_model.coefficients) AS coefficient
FROM deployments
WHERE len(telemetry_model.coefficients) = 22 AND telemetry_model.feature_names = [
    'cpu_mean', 'memory_mean_gb', 'disk_activity_kbps', 'network_activity_kbps', 'active_vms',
    'resource_cost_index', 'estimated_cost_index', 'hour', 'day_of_week', 'day_of_month', 'is_weekend',
    'hour_sin', 'hour_cos', 'dow_sin', 'dow_cos', 'cpu_change', 'memory_change', 'disk_change',
    'network_change', 'active_vms_change', 'resource_cost_change', 'cost_lag_1'
]
