-- uses: charges_of_last_two_days
SELECT
    account_id,
    service_name,
    coalesce(sum(billed_cost) FILTER (age = 1), 0) AS previous_cost,
    coalesce(sum(billed_cost) FILTER (age = 0), 0) AS last_cost,
    round(last_cost - previous_cost, 6) AS cost_change
FROM charges_of_last_two_days
WHERE service_name IS NOT NULL
GROUP BY account_id, service_name
