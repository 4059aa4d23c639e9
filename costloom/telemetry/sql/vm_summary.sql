-- uses: clean_samples
SELECT
    fleet_id,
    vm_id,
    count(*) AS sample_count,
    min(sampled_at) AS start_time,
    max(sampled_at) AS end_time,
    avg(cpu_pct) AS cpu_mean,
    max(cpu_pct) AS cpu_max,
    avg(memory_kb) AS memory_mean_kb,
    avg(memory_kb) / 1048576 AS memory_mean_gb,
    avg(disk_read_kbps) AS disk_read_mean_kbps,
    avg(disk_write_kbps) AS disk_write_mean_kbps,
    avg(net_received_kbps) AS network_received_mean_kbps,
    avg(net_transmitted_kbps) AS network_transmitted_mean_kbps
FROM clean_samples
GROUP BY ALL
