-- uses: fleet_five_minute_series
WITH stretched AS (
    SELECT
        * EXCLUDE (time_bucket),
        date_trunc('hour', time_bucket) AS time_bucket,
        100 * (resource_cost_index - min(resource_cost_index) OVER fleet)
            / nullif(max(resource_cost_index) OVER fleet - min(resource_cost_index) OVER fleet, 0) AS cost
    FROM fleet_five_minute_series
    WINDOW fleet AS (PARTITION BY fleet_id)
),
inner_hours AS (
    SELECT
        fleet_id,
        unnest(generate_series(min(time_bucket), max(time_bucket), INTERVAL 1 HOUR)[2:-2]) AS time_bucket
    FROM stretched
    GROUP BY fleet_id
)
SELECT
    fleet_id,
    time_bucket,
    avg(cpu_mean) AS cpu_mean,
    avg(memory_mean_gb) AS memory_mean_gb,
    avg(disk_activity_kbps) AS disk_activity_kbps,
    avg(network_activity_kbps) AS network_activity_kbps,
    avg(active_vms) AS active_vms,
    avg(resource_cost_index) AS resource_cost_index,
    avg(cost) AS estimated_cost_index
FROM inner_hours
LEFT JOIN stretched USING (fleet_id, time_bucket)
GROUP BY fleet_id, time_bucket
