-- uses: text_forms
SELECT
    account_id,
    if(regexp_full_match(charge_period_start, time_form),
       try_cast(trim(charge_period_start) AS TIMESTAMPTZ), NULL) AS charge_period_start,
    if(regexp_full_match(charge_period_end, time_form),
       try_cast(trim(charge_period_end) AS TIMESTAMPTZ), NULL) AS charge_period_end,
    if(regexp_full_match(billed_cost, number_form) AND isfinite(try_cast(billed_cost AS DOUBLE)),
       try_cast(billed_cost AS DOUBLE), NULL) AS billed_cost,
    nullif(service_name, '') AS service_name,
    nullif(resource_id, '') AS resource_id,
    nullif(resource_type, '') AS resource_type,
    nullif(charge_category, '') AS charge_category,
    list_transform(
        [charge_description, provider_name, region_name, billing_currency, consumed_quantity,
         consumed_unit, commitment_discount_id, availability_zone, tags],
        lambda text: nullif(text, '')
    ) AS further_columns
FROM billing_charges, text_forms
