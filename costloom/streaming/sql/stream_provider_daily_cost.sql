-- uses: history_lines
SELECT
    account_id, lower(provider) AS provider, time_bucket::DATE AS cost_date, count(*) AS row_count,
    sum(cost_usd) AS total_cost_usd, min(time_bucket) AS time_range_start, max(time_bucket) AS time_range_end
FROM history_lines
GROUP BY ALL
