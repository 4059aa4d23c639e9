-- uses: clean_samples
SELECT fleet_id, floor(micros / 1e6)::BIGINT AS interval_seconds, count(*) AS interval_count, count(DISTINCT vm_id) AS vm_count
FROM (
    SELECT
        fleet_id, vm_id,
        epoch_us(sampled_at) - lag(epoch_us(sampled_at)) OVER (PARTITION BY fleet_id, vm_id ORDER BY sampled_at) AS micros
    FROM clean_samples
)
WHERE micros IS NOT NULL
GROUP BY ALL
