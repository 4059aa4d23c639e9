-- uses: typed_charges
SELECT
    column_name, column_value, count(*) AS record_count,
    row_number() OVER (
        PARTITION BY column_name ORDER BY record_count DESC, column_value NULLS LAST
    )::INT AS count_rank
FROM (
    SELECT
        unnest(['charge_category', 'service_name', 'resource_type']) AS column_name,
        unnest([charge_category, service_name, resource_type]) AS column_value
    FROM typed_charges
)
GROUP BY column_name, column_value
