-- uses: vm_feature_table
SELECT
    fleet_id, count(*) AS vm_count, count(x) AS indexed_vms, min(x) AS min_index, avg(x) AS mean_index,
    median(x) AS median_index, max(x) AS max_index, stddev_samp(x) AS std_index,
    count(*) FILTER (x < 0.001) AS near_zero_vms
FROM (SELECT fleet_id, resource_cost_index AS x FROM vm_feature_table)
GROUP BY fleet_id
