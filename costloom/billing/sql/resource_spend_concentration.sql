-- uses: typed_charges
SELECT
    *,
    row_number() OVER dearest AS spend_rank,
    100 * positive_cost / sum(positive_cost) OVER () AS positive_cost_percentage,
    100 * sum(positive_cost) OVER dearest / sum(positive_cost) OVER () AS cumulative_positive_pct
FROM (
    SELECT resource_id, sum(billed_cost) AS positive_cost FROM typed_charges WHERE billed_cost > 0 GROUP BY ALL
)
WINDOW dearest AS (ORDER BY round(positive_cost, 6) DESC, resource_id NULLS LAST)
