-- uses: finished_runs
SELECT
    run_id,
    series_id,
    (len(feature_names) > 0 AND list_unique(feature_names) = len(feature_names)
        AND NOT list_contains(feature_names, '')) IS TRUE AS features_valid,
    if(features_valid, list_sort(list_distinct(
        list_filter(input_features, lambda name: NOT list_contains(feature_names, name))
    )), NULL) AS missing_features,
    if(features_valid, list_sort(
        list_filter(feature_names, lambda name: NOT list_contains(input_features, name))
    ), NULL) AS extra_features,
    if(features_valid, feature_names IS NOT DISTINCT FROM input_features, NULL) AS feature_order_matches,
    if(features_valid, runs.output_name IS NOT DISTINCT FROM deployments.output_name, NULL) AS output_matches,
    features_valid AND feature_order_matches AND output_matches AS contract_compatible
FROM finished_runs AS runs
JOIN deployments USING (series_id)
