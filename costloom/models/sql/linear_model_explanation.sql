-- uses: forecast_features, telemetry_coefficients
WITH attributions AS (
    SELECT *, coefficient * (x - avg(x) OVER (PARTITION BY series_id, feature)) AS attribution
    FROM (FROM forecast_features UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, time_bucket)))))
    JOIN telemetry_coefficients USING (series_id, feature)
    WHERE series_id NOT IN (SELECT series_id FROM telemetry_coefficients WHERE isfinite(coefficient) IS NOT TRUE)
)
SELECT
    series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY round(avg(abs(attribution)), 9) DESC, place)::INT AS importance_rank,
    feature,
    avg(abs(attribution)) AS importance,
    coefficient
FROM attributions
GROUP BY series_id, feature, place, coefficient
QUALIFY importance_rank <= 5
