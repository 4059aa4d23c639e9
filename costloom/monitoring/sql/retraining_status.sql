-- uses: drift_report, performance_report
SELECT
    series_id,
    coalesce(status, 'unavailable') AS drift_status,
    performance_status,
    CASE
        WHEN drift_status = 'significant' OR performance_status = 'degraded' THEN 'trigger_retraining'
        WHEN drift_status = 'moderate' THEN 'monitor_closely'
        WHEN 'stable' IN (drift_status, performance_status) THEN 'no_retraining'
        ELSE 'wait_for_data'
    END AS decision,
    decision = 'trigger_retraining' AS trigger_retraining,
    if(drift_status = 'significant', ['Significant production input drift detected.'], [])
        || if(performance_status = 'degraded', ['Production model performance has degraded.'], []) AS trigger_reasons
FROM performance_report
LEFT JOIN drift_report USING (series_id)
