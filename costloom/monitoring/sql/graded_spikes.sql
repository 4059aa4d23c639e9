-- uses: history_lines
-- The spikes of each day, and with a null day those of the whole history.
SELECT
    account_id, provider, service, cost_date,
    count(*) AS value_count,
    avg(cost_usd) AS mean_cost,
    if(min(cost_usd) = max(cost_usd), 0, stddev_pop(cost_usd)) AS std_cost,
    max(cost_usd) AS max_cost,
    if(std_cost = 0, 0, (max_cost - mean_cost) / std_cost) AS score,
    max_cost / greatest(mean_cost, 1e-9) AS spike_ratio,
    CASE
        WHEN score >= 6 OR spike_ratio >= 5 THEN 'critical'
        WHEN score >= 4 OR spike_ratio >= 3 THEN 'high'
        WHEN score >= 3 OR spike_ratio >= 2.5 THEN 'moderate'
        ELSE 'normal'
    END AS severity,
    severity <> 'normal' AS flagged
FROM (SELECT * REPLACE (lower(provider) AS provider), time_bucket::DATE AS cost_date FROM history_lines)
GROUP BY account_id, provider, service, ROLLUP (cost_date)
