SELECT
    *,
    if(isfinite(champion_test_mae) AND champion_test_mae > 0,
       (champion_test_mae - test_mae) / champion_test_mae * 100, NULL) AS improvement,
    (improvement IS NOT NULL AND isfinite(test_mae) AND test_mae >= 0 AND test_samples >= 0) IS TRUE AS is_measured,
    is_measured AND test_samples >= 30 AND improvement >= 2 AS is_approved
FROM model_runs
WHERE status = 'FINISHED'
