-- uses: typed_charges
SELECT
    account_id,
    charge_period_start::DATE AS charge_date,
    coalesce(sum(billed_cost), 0) AS total_billed_cost,
    sum(greatest(billed_cost, 0)) AS positive_cost,
    sum(least(billed_cost, 0)) AS negative_cost,
    count(*) AS record_count,
    count(*) FILTER (billed_cost > 0) AS positive_records,
    count(*) FILTER (billed_cost < 0) AS negative_records,
    count(*) FILTER (billed_cost = 0) AS zero_records
FROM typed_charges
WHERE charge_period_start IS NOT NULL
GROUP BY ALL
