-- uses: valid_hours
SELECT
    series_id,
    count(*) AS sample_count,
    avg(abs(rolling_error)) AS rolling_mae,
    sqrt(avg(rolling_error ** 2)) AS rolling_rmse,
    avg(abs(persistence_error)) AS persistence_mae,
    sqrt(avg(persistence_error ** 2)) AS persistence_rmse
FROM (
    SELECT
        *,
        target_next_hour_cost - estimated_cost_index AS persistence_error,
        target_next_hour_cost - avg(estimated_cost_index) OVER (
            PARTITION BY series_id ORDER BY time_bucket ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
        ) AS rolling_error
    FROM valid_hours
)
WHERE hour_number > floor(0.70::DOUBLE * (hour_count - 1)) AND hour_number <= floor(0.85::DOUBLE * (hour_count - 1))
GROUP BY series_id
