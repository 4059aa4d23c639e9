-- uses: split_hours
WITH lines AS (
    SELECT
        series_id,
        count(*) AS training_samples,
        if(count(DISTINCT estimated_cost_index) > 1, regr_slope(target_next_hour_cost, estimated_cost_index), 0) AS slope,
        avg(target_next_hour_cost) - slope * avg(estimated_cost_index) AS intercept
    FROM split_hours
    WHERE split_name = 'train'
    GROUP BY series_id
)
SELECT
    series_id, training_samples, slope, intercept,
    avg(miss) FILTER (split_name = 'validation') AS validation_mae,
    avg(miss) FILTER (split_name = 'test') AS test_mae,
    avg(abs(persistence_error)) FILTER (split_name = 'test') AS persistence_test_mae
FROM (
    SELECT *, abs(target_next_hour_cost - intercept - slope * estimated_cost_index) AS miss
    FROM lines JOIN split_hours USING (series_id)
)
GROUP BY ALL
