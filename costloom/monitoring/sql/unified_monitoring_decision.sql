-- uses: validation_test_psi, sustained_degradation_alert
SELECT
    series_id,
    coalesce(list(feature ORDER BY feature) FILTER (psi > 0.25), []) AS drifted_features,
    len(drifted_features)::INT AS drifted_feature_count,
    max(psi) AS max_psi,
    degraded AS performance_degraded,
    drifted_feature_count > 0 OR degraded AS trigger_retraining
FROM validation_test_psi
JOIN sustained_degradation_alert USING (series_id)
WHERE feature <> 'target_next_hour_cost'
GROUP BY series_id, degraded
