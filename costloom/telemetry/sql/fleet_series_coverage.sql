-- uses: fleet_five_minute_series
SELECT
    fleet_id,
    min(time_bucket) AS first_bucket,
    max(time_bucket) AS last_bucket,
    count(*) AS bucket_count,
    coalesce(sum(silent), 0)::BIGINT AS silent_buckets,
    coalesce(5 * max(silent), 0)::BIGINT AS longest_silence_minutes,
    count(*) - count(resource_cost_index) AS unscored_buckets,
    min(resource_cost_index) AS min_index,
    max(resource_cost_index) AS max_index
FROM (
    SELECT
        *,
        date_diff('minute', lag(time_bucket) OVER (PARTITION BY fleet_id ORDER BY time_bucket), time_bucket) // 5 - 1 AS silent
    FROM fleet_five_minute_series
)
GROUP BY fleet_id
