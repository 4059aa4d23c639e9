-- uses: sample_usage
WITH bucketed AS (
    SELECT *, date_trunc('hour', sampled_at) AS time_bucket FROM sample_usage
),
grid AS (
    SELECT fleet_id, vm_id, unnest(generate_series(min(time_bucket), max(time_bucket), INTERVAL 1 HOUR)) AS time_bucket
    FROM bucketed
    GROUP BY fleet_id, vm_id
)
SELECT
    fleet_id, vm_id, time_bucket, count(sampled_at) AS sample_count, avg(cpu) AS cpu_mean,
    avg(memory) AS memory_mean_gb, avg(disk) AS disk_activity_kbps, avg(network) AS network_activity_kbps
FROM grid
LEFT JOIN bucketed USING (fleet_id, vm_id, time_bucket)
GROUP BY ALL
