-- uses: typed_charges
SELECT * EXCLUDE (resource_type, further_columns)
FROM (
    SELECT 'non_usage' AS reason, * FROM typed_charges WHERE charge_category IS DISTINCT FROM 'Usage'
    UNION ALL
    SELECT 'invalid_period', * FROM typed_charges WHERE charge_period_end < charge_period_start
)
