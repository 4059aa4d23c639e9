-- uses: typed_charges
SELECT
    category,
    count(billed_cost) AS record_count,
    100.0::DOUBLE * count(billed_cost) / nullif((SELECT count(*) FROM typed_charges), 0) AS percentage,
    coalesce(sum(billed_cost), 0) AS total_cost,
    min(billed_cost) AS min_cost,
    max(billed_cost) AS max_cost
FROM (VALUES ('Negative', -1), ('Zero', 0), ('Positive', 1)) AS categories (category, direction)
LEFT JOIN typed_charges ON sign(billed_cost) = direction
GROUP BY category
