-- uses: finished_runs
SELECT
    run_id,
    series_id,
    CASE
        WHEN NOT is_measured THEN 'invalid_metrics'
        WHEN test_samples < 30 THEN 'insufficient_data'
        WHEN is_approved THEN 'promote_candidate'
        ELSE 'reject_candidate'
    END AS decision,
    is_approved AS promote_candidate,
    if(is_measured, test_mae < champion_test_mae, NULL) AS candidate_is_better,
    if(is_measured, improvement, NULL) AS improvement_percent,
    if(is_measured, 0.98 * champion_test_mae, NULL) AS required_candidate_mae
FROM finished_runs
