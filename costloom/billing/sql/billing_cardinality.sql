-- uses: typed_charges
SELECT
    unnest(['service_name', 'resource_id', 'resource_type', 'charge_category']) AS column_name,
    unnest([count(DISTINCT service_name), count(DISTINCT resource_id),
            count(DISTINCT resource_type), count(DISTINCT charge_category)]) AS unique_values,
    count(*) - unnest([count(service_name), count(resource_id),
                       count(resource_type), count(charge_category)]) AS missing_values
FROM typed_charges
