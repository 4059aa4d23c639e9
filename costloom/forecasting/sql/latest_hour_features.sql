-- uses: features_of_every_row, spaced_hours
WITH newest_two AS (
    SELECT *
    FROM spaced_hours
    WHERE time_bucket IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY series_id ORDER BY time_bucket DESC) <= 2
),
servable AS (
    SELECT series_id, max(time_bucket) AS time_bucket
    FROM newest_two
    GROUP BY series_id
    HAVING count(*) = 2 AND bool_and(is_usable) AND min(time_bucket) + INTERVAL 1 HOUR = max(time_bucket)
)
SELECT * FROM features_of_every_row SEMI JOIN servable USING (series_id, time_bucket)
