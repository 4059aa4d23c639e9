-- uses: sample_usage
WITH per_vm AS (
    SELECT
        fleet_id, vm_id, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS time_bucket,
        avg(cpu) AS c, avg(memory) AS m, avg(disk) AS d, avg(network) AS n, bool_or(cpu > 0) AS active
    FROM sample_usage
    GROUP BY ALL
),
per_fleet AS (
    SELECT
        fleet_id, time_bucket, avg(c) AS c, avg(m) AS m, avg(d) AS d, avg(n) AS n,
        count(*) FILTER (active) AS active_vms
    FROM per_vm
    GROUP BY fleet_id, time_bucket
),
scored AS (
    SELECT
        fleet_id, time_bucket,
        c AS cpu_mean, m AS memory_mean_gb, d AS disk_activity_kbps, n AS network_activity_kbps, active_vms,
        if(max(c) OVER f = min(c) OVER f, 0, (c - min(c) OVER f) / (max(c) OVER f - min(c) OVER f)) AS cpu_score,
        if(max(m) OVER f = min(m) OVER f, 0, (m - min(m) OVER f) / (max(m) OVER f - min(m) OVER f)) AS memory_score,
        if(max(d) OVER f = min(d) OVER f, 0, (d - min(d) OVER f) / (max(d) OVER f - min(d) OVER f)) AS disk_score,
        if(max(n) OVER f = min(n) OVER f, 0, (n - min(n) OVER f) / (max(n) OVER f - min(n) OVER f)) AS network_score
    FROM per_fleet
    WINDOW f AS (PARTITION BY fleet_id)
)
SELECT *, 0.40 * cpu_score + 0.30 * memory_score + 0.15 * disk_score + 0.15 * network_score AS resource_cost_index
FROM scored
