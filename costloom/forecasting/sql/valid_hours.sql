-- uses: refused_hourly_series
SELECT
    *,
    row_number() OVER hours AS hour_number,
    count(*) OVER (PARTITION BY series_id) AS hour_count,
    lead(estimated_cost_index) OVER hours AS target_next_hour_cost
FROM hourly_metrics
WHERE series_id NOT IN (SELECT series_id FROM refused_hourly_series)
WINDOW hours AS (PARTITION BY series_id ORDER BY time_bucket)
