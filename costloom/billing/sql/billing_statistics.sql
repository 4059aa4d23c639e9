-- uses: typed_charges
WITH measured AS (
    SELECT 'billed_cost' AS measure, billed_cost AS x FROM typed_charges
    UNION ALL
    SELECT 'daily_total', coalesce(sum(billed_cost), 0)
    FROM typed_charges WHERE charge_period_start IS NOT NULL GROUP BY charge_period_start::DATE
    UNION ALL
    SELECT 'duration_seconds', (epoch_us(charge_period_end) - epoch_us(charge_period_start)) / 1e6
    FROM typed_charges
    UNION ALL
    SELECT unnest(['billed_cost', 'daily_total', 'duration_seconds']), NULL
)
SELECT
    measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS maximum
FROM measured
GROUP BY measure
