-- uses: split_hours
SELECT
    series_id,
    split_name,
    count(*) AS sample_count,
    avg(abs(persistence_error)) AS mae,
    sqrt(avg(persistence_error ** 2)) AS rmse,
    round(avg(persistence_error), 9) AS bias,
    if(count(DISTINCT target_next_hour_cost) > 1,
       1 - avg(persistence_error ** 2) / var_pop(target_next_hour_cost), NULL) AS r2
FROM split_hours
WHERE split_name <> 'train'
GROUP BY ALL
