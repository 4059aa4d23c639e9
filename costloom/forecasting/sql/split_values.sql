-- uses: split_hours
SELECT series_id, split_name, feature, x
FROM split_hours
UNPIVOT (x FOR feature IN (
    cpu_mean, memory_mean_gb, disk_activity_kbps, network_activity_kbps, active_vms,
    resource_cost_index, estimated_cost_index, target_next_hour_cost
))
