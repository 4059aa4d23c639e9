-- uses: flat_log
SELECT
    series_id,
    count(miss) AS sample_count,
    avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    round(avg(miss), 9) AS bias,
    100 * avg(abs(miss / nullif(observed, 0))) AS mape_percent,
    if(isfinite(production_test_mae) AND production_test_mae > 0, production_test_mae, NULL) AS baseline_mae,
    1.2 * baseline_mae AS mae_limit,
    100 * (mae - baseline_mae) / baseline_mae AS degradation_percent,
    CASE
        WHEN baseline_mae IS NULL THEN 'unavailable'
        WHEN sample_count < 30 THEN 'insufficient_data'
        WHEN mae > mae_limit THEN 'degraded'
        ELSE 'stable'
    END AS performance_status,
    performance_status = 'degraded' AS retraining_candidate
FROM deployments
LEFT JOIN (
    FROM flat_log WHERE miss IS NOT NULL QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY age) <= 1000
) USING (series_id)
GROUP BY series_id, production_test_mae
