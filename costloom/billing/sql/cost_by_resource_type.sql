-- uses: typed_charges
SELECT
    resource_type,
    coalesce(sum(billed_cost), 0) AS net_cost,
    sum(greatest(billed_cost, 0)) AS positive_cost,
    sum(least(billed_cost, 0)) AS negative_cost,
    avg(billed_cost) AS mean_cost,
    median(billed_cost) AS median_cost,
    count(*) AS record_count,
    100 * net_cost / nullif(sum(net_cost) OVER (), 0) AS cost_percentage,
    100 * positive_cost / nullif(sum(positive_cost) OVER (), 0) AS positive_cost_percentage
FROM typed_charges
GROUP BY resource_type
