-- uses: reference_profile_export
WITH profiled AS (
    SELECT series_id, count(*)::INT AS bin_count, any_value(training_sample_count) AS reference_sample_count
    FROM reference_profile_export
    GROUP BY series_id
),
bundles AS (
    SELECT
        series_id, registered_model, model_alias, model_version,
        list_filter(
            input_features, lambda name, place: name IS NOT NULL AND list_position(input_features, name) = place
        ) AS input_features,
        output_name,
        if(isfinite(production_test_mae), production_test_mae, NULL) AS production_test_mae,
        '1_hour' AS forecast_horizon,
        if(bin_count IS NULL, 'missing_profile', NULL) AS problem,
        bin_count, reference_sample_count,
        if(isfinite(intercept + slope * 24.397998), intercept + slope * 24.397998, NULL) AS test_prediction
    FROM deployments
    LEFT JOIN profiled USING (series_id)
    WHERE model_version <> ''
)
SELECT series_id, bundles.model_version IS NOT NULL AS exported, bundles.* EXCLUDE (series_id)
FROM deployments
LEFT JOIN bundles USING (series_id)
