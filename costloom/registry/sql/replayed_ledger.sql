-- uses: finished_runs
-- Each deployment as step 0, followed by its versioned runs applied one after the other.
WITH RECURSIVE queue AS (
    SELECT
        *, trim(candidate_version, ' ') AS candidate,
        row_number() OVER (PARTITION BY series_id ORDER BY started_at, run_id) AS turn
    FROM finished_runs
    WHERE is_measured AND trim(candidate_version, ' ') <> ''
),
steps (series_id, step, run_id, candidate, defender, decision, champion) AS (
    SELECT series_id, 0::BIGINT, NULL::BIGINT, NULL::TEXT, NULL::TEXT, NULL::TEXT, trim(model_version, ' ')
    FROM deployments
    UNION ALL
    SELECT
        series_id, turn, queue.run_id, queue.candidate, champion,
        CASE
            WHEN NOT is_approved THEN 'candidate_rejected'
            WHEN allow_promotion IS NOT TRUE THEN 'promotion_pending'
            WHEN queue.candidate = champion THEN 'already_champion'
            ELSE 'candidate_promoted'
        END AS verdict,
        if(verdict = 'candidate_promoted', queue.candidate, champion)
    FROM steps
    JOIN queue USING (series_id)
    WHERE turn = step + 1
)
SELECT * FROM steps
