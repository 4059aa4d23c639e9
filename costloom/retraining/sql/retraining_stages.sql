-- uses: retraining_status, split_hours
-- How far each attempt gets, and the champion's error: all that doesn't depend on a fitted model.
WITH stages AS (
    SELECT
        series_id,
        decision AS monitoring_decision,
        CASE
            WHEN NOT trigger_retraining THEN 'skipped'
            WHEN coalesce(row_count, 0) < 202 THEN 'blocked'
            WHEN series_id IN (SELECT series_id FROM split_hours) THEN 'evaluated'
            ELSE 'failed'
        END AS stage,
        if(trigger_retraining, coalesce(row_count, 0), NULL) AS raw_hourly_rows
    FROM retraining_status
    LEFT JOIN (SELECT series_id, count(*) AS row_count FROM hourly_metrics GROUP BY series_id) USING (series_id)
),
champions AS (
    SELECT
        series_id,
        'evaluated' AS stage,
        count(*) AS test_samples,
        avg(abs(target_next_hour_cost - (intercept + slope * estimated_cost_index))) AS champion_test_mae
    FROM split_hours
    JOIN deployments USING (series_id)
    WHERE split_name = 'test'
    GROUP BY series_id
)
SELECT series_id, monitoring_decision, stage, raw_hourly_rows, test_samples, champion_test_mae
FROM stages
LEFT JOIN champions USING (series_id, stage)
