-- uses: typed_charges, billing_missing_values
SELECT
    count(*) AS row_count,
    (SELECT coalesce(sum(missing_count), 0)::BIGINT FROM billing_missing_values) AS missing_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM typed_charges)) AS duplicate_rows,
    count(*) - count(charge_period_start) AS invalid_starts,
    count(*) - count(charge_period_end) AS invalid_ends,
    count(*) - count(billed_cost) AS invalid_costs,
    count(*) FILTER (charge_period_end < charge_period_start) AS invalid_periods,
    min(charge_period_start::DATE) AS first_date,
    max(charge_period_start::DATE) AS last_date,
    count(DISTINCT charge_period_start::DATE) AS distinct_dates
FROM typed_charges
