SELECT
    fleet_id, vm_id, sampled_at, received_at,
    if(isfinite(COLUMNS('cpu_pct|memory_kb|kbps')), COLUMNS('cpu_pct|memory_kb|kbps'), NULL)
FROM vm_samples
WHERE sampled_at IS NOT NULL
