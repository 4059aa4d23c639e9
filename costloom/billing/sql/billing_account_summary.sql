-- uses: typed_charges
SELECT
    account_id,
    count(*) AS row_count,
    min(charge_period_start) AS date_start,
    max(charge_period_start) AS date_end,
    count(DISTINCT service_name) AS unique_services,
    count(DISTINCT resource_id) AS unique_resources,
    count(DISTINCT resource_type) AS unique_resource_types,
    coalesce(sum(billed_cost), 0) AS total_billed_cost,
    sum(greatest(billed_cost, 0)) AS positive_cost,
    sum(least(billed_cost, 0)) AS negative_cost,
    count(*) FILTER (billed_cost = 0) AS zero_cost_records,
    count(*) - count(DISTINCT charge) AS duplicate_rows
FROM typed_charges AS charge
GROUP BY account_id
