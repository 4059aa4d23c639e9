-- uses: typed_charges
SELECT
    account_id, charge_period_start, billed_cost, service_name, resource_id, copies,
    (copies - 1) * billed_cost AS surplus_cost
FROM (SELECT *, count(*) AS copies FROM typed_charges GROUP BY ALL)
WHERE copies > 1
