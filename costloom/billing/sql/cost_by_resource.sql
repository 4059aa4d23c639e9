-- uses: typed_charges
SELECT
    account_id,
    resource_id,
    coalesce(sum(billed_cost), 0) AS net_cost,
    sum(greatest(billed_cost, 0)) AS positive_cost,
    sum(least(billed_cost, 0)) AS negative_cost,
    avg(billed_cost) AS mean_cost,
    count(*) AS record_count
FROM typed_charges
GROUP BY ALL
