-- uses: typed_charges
SELECT
    row_number() OVER (
        ORDER BY billed_cost DESC, charge_period_start, account_id, service_name, resource_type, charge_category
    )::INT AS cost_rank,
    billed_cost, charge_period_start, account_id, service_name, resource_type, charge_category
FROM typed_charges
WHERE billed_cost > 0
QUALIFY cost_rank <= 20
