SELECT
    series_id,
    direction,
    row_number() OVER (
        PARTITION BY series_id, direction
        ORDER BY if(direction = 'lowest', 1, -1) * estimated_cost_index, time_bucket, resource_cost_index, active_vms
    )::INT AS cost_rank,
    time_bucket, estimated_cost_index, resource_cost_index, active_vms
FROM (SELECT *, unnest(['lowest', 'highest']) AS direction FROM hourly_metrics)
WHERE time_bucket IS NOT NULL
    AND isfinite(estimated_cost_index) AND isfinite(resource_cost_index) AND isfinite(active_vms)
QUALIFY cost_rank <= 5
