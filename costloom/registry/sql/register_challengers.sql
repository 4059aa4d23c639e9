-- uses: finished_runs
WITH highest AS (
    SELECT series_id, max(try_cast(version AS BIGINT)) AS version
    FROM (SELECT series_id, model_version AS version FROM deployments UNION SELECT series_id, candidate_version FROM model_runs)
    WHERE regexp_full_match(version, ' *\d{1,9} *')
    GROUP BY series_id
)
SELECT
    run_id,
    series_id,
    coalesce(version, 0) + row_number() OVER in_order AS new_version,
    lead(run_id) OVER in_order IS NULL AS is_challenger,
    'automatic_challenger' AS lifecycle_role
FROM finished_runs
LEFT JOIN highest USING (series_id)
WHERE is_approved AND candidate_version IS NULL
WINDOW in_order AS (PARTITION BY series_id ORDER BY started_at, run_id)
