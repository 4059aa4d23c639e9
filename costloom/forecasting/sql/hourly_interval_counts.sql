-- uses: spaced_hours
SELECT series_id, interval_seconds, count(*) AS interval_count
FROM spaced_hours
WHERE interval_seconds IS NOT NULL
GROUP BY ALL
