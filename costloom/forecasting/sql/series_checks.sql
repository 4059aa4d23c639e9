-- uses: spaced_hours
SELECT *, if(check_name = 'row_count', observed >= 3, observed = 0) AS passes
FROM (
    SELECT
        series_id,
        unnest(range(7)) AS check_number,
        unnest(['row_count', 'invalid_timestamps', 'missing_cells', 'infinite_cells', 'negative_cells',
                'duplicate_timestamps', 'non_hourly_intervals']) AS check_name,
        unnest([
            count(*),
            count(*) - count(time_bucket),
            sum(len(list_filter(metrics, lambda x: x IS NULL OR isnan(x)))),
            sum(len(list_filter(metrics, lambda x: isinf(x)))),
            sum(len(list_filter(metrics, lambda x: x < 0))),
            count(time_bucket) - count(DISTINCT time_bucket),
            count(*) FILTER (interval_seconds <> 3600)
        ])::BIGINT AS observed
    FROM spaced_hours
    GROUP BY series_id
)
