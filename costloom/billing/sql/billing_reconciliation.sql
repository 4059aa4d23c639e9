-- uses: typed_charges
SELECT
    account_id,
    coalesce(sum(billed_cost), 0) AS raw_total,
    coalesce(sum(billed_cost) FILTER (charge_period_start IS NOT NULL), 0) AS daily_total,
    count(*) FILTER (charge_period_start IS NULL) AS undated_records,
    coalesce(sum(billed_cost) FILTER (charge_period_start IS NULL), 0) AS undated_cost,
    abs(daily_total - raw_total) <= 1e-8 + 1e-5 * abs(raw_total) AS reconciled
FROM typed_charges
GROUP BY account_id
