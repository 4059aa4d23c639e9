-- uses: typed_charges
WITH services AS (
    SELECT
        account_id,
        service_name,
        coalesce(sum(billed_cost), 0) AS total_cost,
        coalesce(sum(abs(billed_cost)), 0) AS absolute_cost,
        sum(greatest(billed_cost, 0)) AS positive_cost,
        sum(least(billed_cost, 0)) AS negative_cost,
        count(*) AS record_count,
        nullif(sum(positive_cost) OVER (PARTITION BY account_id), 0) AS gross
    FROM typed_charges
    GROUP BY account_id, service_name
)
SELECT
    * EXCLUDE (gross),
    (row_number() OVER dearest)::INT AS spend_rank,
    100 * positive_cost / gross AS positive_cost_percentage,
    100 * sum(positive_cost) OVER dearest / gross AS cumulative_positive_pct
FROM services
WINDOW dearest AS (PARTITION BY account_id ORDER BY round(positive_cost, 6) DESC, service_name NULLS LAST)
