-- uses: features_of_every_row, telemetry_coefficients
SELECT
    series_id, time_bucket,
    if(count(coefficient * x) = 22, any_value(model_intercept) + sum(coefficient * x ORDER BY place), NULL) AS forecast
FROM (FROM features_of_every_row UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, time_bucket)))))
JOIN telemetry_coefficients USING (series_id, feature)
GROUP BY ALL
