SELECT
    *,
    [cpu_mean, memory_mean_gb, disk_activity_kbps, network_activity_kbps, active_vms,
     resource_cost_index, estimated_cost_index] AS metrics,
    len(list_filter(metrics, lambda x: isfinite(x) AND x >= 0)) = 7 AS is_usable,
    (epoch_us(time_bucket) - lag(epoch_us(time_bucket)) OVER (PARTITION BY series_id ORDER BY time_bucket)) / 1e6
        AS interval_seconds
FROM hourly_metrics
