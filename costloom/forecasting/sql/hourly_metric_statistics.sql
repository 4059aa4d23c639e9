SELECT
    series_id, metric, count(x) AS value_count, count(*) - count(x) AS unusable_count,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS maximum
FROM (
    SELECT series_id, metric, if(isfinite(cell), cell, NULL) AS x
    FROM hourly_metrics
    UNPIVOT INCLUDE NULLS (cell FOR metric IN (COLUMNS(* EXCLUDE (series_id, time_bucket))))
)
GROUP BY ALL
