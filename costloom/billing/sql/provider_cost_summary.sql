-- uses: history_lines
SELECT
    provider_name,
    service,
    sum(cost_usd) AS service_cost_usd,
    (sum(count(cost_usd)) OVER listed)::BIGINT AS row_count,
    coalesce(sum(sum(cost_usd)) OVER listed, 0) AS total_cost_usd,
    min(min(time_bucket)) OVER listed AS time_range_start,
    max(max(time_bucket)) OVER listed AS time_range_end
FROM cloud_providers
LEFT JOIN history_lines ON lower(provider) = lower(provider_name)
GROUP BY provider_name, service
WINDOW listed AS (PARTITION BY provider_name)
