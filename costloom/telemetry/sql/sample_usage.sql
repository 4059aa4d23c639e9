-- uses: clean_samples
SELECT
    fleet_id, vm_id, sampled_at, received_at,
    cpu_pct AS cpu,
    memory_kb / 1048576 AS memory,
    coalesce(disk_read_kbps, 0) + coalesce(disk_write_kbps, 0) AS disk,
    coalesce(net_received_kbps, 0) + coalesce(net_transmitted_kbps, 0) AS network
FROM clean_samples
