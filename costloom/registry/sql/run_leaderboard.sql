-- uses: finished_runs
SELECT
    run_id, series_id, run_name, test_mae,
    row_number() OVER (PARTITION BY series_id ORDER BY test_mae, run_id)::INT AS mae_rank,
    improvement AS improvement_percent,
    if(isfinite(validation_mae) AND validation_mae > 0, test_mae - validation_mae, NULL) AS mae_increase,
    100 * mae_increase / validation_mae AS mae_increase_percent,
    mae_rank = 1 AS is_best_overall,
    is_learned AND row_number() OVER (PARTITION BY series_id, is_learned ORDER BY test_mae, run_id) = 1 AS is_best_learned
FROM (SELECT *, run_name IS DISTINCT FROM 'naive_baseline' AS is_learned FROM finished_runs)
WHERE isfinite(test_mae) AND test_mae >= 0
