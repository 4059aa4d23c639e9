-- uses: charges_of_last_two_days
SELECT
    account_id,
    last_date,
    count(*) FILTER (age = 1) AS previous_records,
    count(*) FILTER (age = 0) AS last_records,
    sum(if(age = 1, greatest(billed_cost, 0), 0)) AS previous_positive_cost,
    sum(if(age = 0, greatest(billed_cost, 0), 0)) AS last_positive_cost,
    sum(if(age = 1, least(billed_cost, 0), 0)) AS previous_negative_cost,
    sum(if(age = 0, least(billed_cost, 0), 0)) AS last_negative_cost
FROM charges_of_last_two_days
GROUP BY ALL
