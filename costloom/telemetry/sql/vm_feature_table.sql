-- uses: vm_summary
WITH features AS (
    SELECT
        fleet_id,
        vm_id,
        (epoch_us(end_time) - epoch_us(start_time)) / 3.6e9 AS observation_span_hours,
        cpu_max - cpu_mean AS cpu_burst_gap,
        cpu_mean / 100 AS cpu_intensity,
        cpu_max / 100 AS cpu_peak_intensity,
        memory_mean_gb AS memory_intensity,
        disk_read_mean_kbps + disk_write_mean_kbps AS disk_activity_kbps,
        network_received_mean_kbps + network_transmitted_mean_kbps AS network_activity_kbps,
        disk_activity_kbps + network_activity_kbps AS io_activity_kbps,
        if(disk_activity_kbps > 0, disk_read_mean_kbps / disk_activity_kbps, 0) AS disk_read_ratio,
        if(network_activity_kbps > 0, network_received_mean_kbps / network_activity_kbps, 0) AS network_receive_ratio,
        cpu_intensity AS c, memory_intensity AS m, disk_read_ratio AS d, network_receive_ratio AS n
    FROM vm_summary
),
scored AS (
    SELECT
        * EXCLUDE (c, m, d, n),
        if(max(c) OVER f = min(c) OVER f, 0, (c - min(c) OVER f) / (max(c) OVER f - min(c) OVER f)) AS cpu_score,
        if(max(m) OVER f = min(m) OVER f, 0, (m - min(m) OVER f) / (max(m) OVER f - min(m) OVER f)) AS memory_score,
        if(max(d) OVER f = min(d) OVER f, 0, (d - min(d) OVER f) / (max(d) OVER f - min(d) OVER f)) AS disk_score,
        if(max(n) OVER f = min(n) OVER f, 0, (n - min(n) OVER f) / (max(n) OVER f - min(n) OVER f)) AS network_score
    FROM features
    WINDOW f AS (PARTITION BY fleet_id)
)
SELECT *, 0.40 * cpu_score + 0.30 * memory_score + 0.15 * disk_score + 0.15 * network_score AS resource_cost_index
FROM scored
