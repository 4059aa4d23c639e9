-- uses: text_forms
SELECT *
FROM (
    SELECT
        account_id,
        try_cast(trim(time_bucket) AS TIMESTAMPTZ) AS time_bucket,
        nullif(provider, '') AS provider,
        nullif(service, '') AS service,
        try_cast(cost_usd AS DOUBLE) AS cost_usd
    FROM cost_history AS raw, text_forms
    WHERE regexp_full_match(raw.time_bucket, time_form) AND regexp_full_match(raw.cost_usd, number_form)
)
WHERE time_bucket IS NOT NULL AND isfinite(cost_usd)
