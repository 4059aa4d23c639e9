-- uses: typed_charges
WITH services AS (
    SELECT
        service_name, coalesce(sum(billed_cost), 0) AS total_cost, avg(billed_cost) AS mean_cost,
        median(billed_cost) AS median_cost, count(*) AS record_count,
        100 * total_cost / nullif(sum(total_cost) OVER (), 0) AS cost_percentage
    FROM typed_charges
    GROUP BY service_name
)
SELECT
    *,
    (row_number() OVER dearest)::INT AS cost_rank,
    sum(cost_percentage) OVER dearest AS cumulative_cost_percentage
FROM services
WINDOW dearest AS (ORDER BY round(total_cost, 6) DESC, service_name NULLS LAST)
