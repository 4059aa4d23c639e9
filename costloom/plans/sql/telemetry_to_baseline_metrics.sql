-- uses: fleet_hourly_cost
WITH hours AS (
    SELECT
        fleet_id,
        len(list_filter(
            [cpu_mean, memory_mean_gb, disk_activity_kbps, network_activity_kbps, active_vms,
             resource_cost_index, estimated_cost_index],
            lambda x: x >= 0
        )) < 7 AS is_incomplete,
        row_number() OVER in_order - 1 AS place,
        count(*) OVER (PARTITION BY fleet_id) - 2 AS n,
        lead(estimated_cost_index) OVER in_order - estimated_cost_index AS miss
    FROM fleet_hourly_cost
    WINDOW in_order AS (PARTITION BY fleet_id ORDER BY time_bucket)
),
tested AS (
    SELECT *, if(place > floor(0.70::DOUBLE * n) + floor(0.15::DOUBLE * n), miss, NULL) AS test_miss FROM hours
)
SELECT
    fleet_id,
    count(place) AS hourly_rows,
    count(*) FILTER (is_incomplete) AS incomplete_hours,
    CASE WHEN incomplete_hours > 0 THEN 'invalid' WHEN hourly_rows < 9 THEN 'too_short' ELSE 'evaluated' END AS status,
    if(status = 'evaluated', count(test_miss), NULL) AS test_samples,
    if(status = 'evaluated', avg(abs(test_miss)), NULL) AS test_mae,
    if(status = 'evaluated', sqrt(avg(test_miss ** 2)), NULL) AS test_rmse
FROM (SELECT DISTINCT fleet_id FROM vm_samples)
LEFT JOIN tested USING (fleet_id)
GROUP BY fleet_id
