-- uses: finished_runs, serving_contract_check
SELECT
    series_id,
    count(run_id) AS finished_runs,
    count(*) FILTER (is_approved) AS better_runs,
    count(*) FILTER (is_approved AND contract_compatible) AS deployable_runs,
    first(run_id ORDER BY test_mae, run_id) FILTER (is_approved AND contract_compatible) AS best_run_id,
    min(test_mae) FILTER (is_approved AND contract_compatible) AS best_test_mae,
    first(improvement ORDER BY test_mae, run_id) FILTER (is_approved AND contract_compatible) AS best_improvement_percent
FROM deployments
LEFT JOIN (FROM finished_runs JOIN serving_contract_check USING (series_id, run_id)) USING (series_id)
GROUP BY series_id
