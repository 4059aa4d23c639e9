-- uses: typed_charges
SELECT
    column_name,
    count(*) FILTER (cell IS NULL) AS missing_count,
    100.0::DOUBLE * missing_count / count(*) AS missing_pct,
    missing_count = count(*) AS is_empty,
    row_number() OVER (ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM (
    SELECT
        unnest(['charge_period_start', 'charge_period_end', 'billed_cost', 'service_name',
                'resource_id', 'resource_type', 'charge_category', 'charge_description',
                'provider_name', 'region_name', 'billing_currency', 'consumed_quantity',
                'consumed_unit', 'commitment_discount_id', 'availability_zone', 'tags']) AS column_name,
        unnest([charge_period_start::TEXT, charge_period_end::TEXT, billed_cost::TEXT, service_name,
                resource_id, resource_type, charge_category] || further_columns) AS cell
    FROM typed_charges
)
GROUP BY column_name
HAVING missing_count > 0
