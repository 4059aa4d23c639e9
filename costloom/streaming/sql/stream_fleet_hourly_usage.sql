-- uses: sample_usage
WITH per_vm AS (
    SELECT
        fleet_id, vm_id, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS bucket, count(*) AS samples,
        avg(cpu) AS c, avg(memory) AS m, avg(disk) AS d, avg(network) AS n, bool_or(cpu > 0) AS active
    FROM sample_usage
    WHERE received_at <= sampled_at + INTERVAL 10 MINUTE
    GROUP BY ALL
),
per_bucket AS (
    SELECT
        fleet_id, bucket, sum(samples) AS samples, avg(c) AS c, avg(m) AS m, avg(d) AS d, avg(n) AS n,
        count(*) FILTER (active) AS active
    FROM per_vm
    GROUP BY fleet_id, bucket
)
SELECT
    fleet_id, date_trunc('hour', bucket) AS time_bucket, sum(samples)::BIGINT AS sample_count, avg(c) AS cpu_mean,
    avg(m) AS memory_mean_gb, avg(d) AS disk_activity_kbps, avg(n) AS network_activity_kbps, avg(active) AS active_vms
FROM per_bucket
GROUP BY ALL
