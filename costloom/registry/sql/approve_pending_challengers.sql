-- uses: replayed_ledger, registry_alias_upsert, serving_contract_check
WITH RECURSIVE last_runs AS (
    SELECT series_id, candidate, run_id, decision, contract_compatible
    FROM replayed_ledger
    JOIN serving_contract_check USING (series_id, run_id)
    QUALIFY step = max(step) OVER (PARTITION BY series_id, candidate)
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY decided_at, approval_id) AS turn
    FROM (SELECT DISTINCT *, trim(candidate_version, ' ') AS candidate FROM promotion_approvals)
    LEFT JOIN last_runs USING (series_id, candidate)
    WHERE candidate IS DISTINCT FROM '*'
),
steps (series_id, step, approval_id, candidate_version, run_id, defender, registry_decision, champion) AS (
    SELECT series_id, 0::BIGINT, NULL::BIGINT, NULL::TEXT, NULL::BIGINT, NULL::TEXT, NULL::TEXT, champion_version
    FROM registry_alias_upsert
    UNION ALL
    SELECT
        series_id, turn, queue.approval_id, candidate, queue.run_id, champion,
        CASE
            WHEN queue.run_id IS NULL THEN 'unknown_version'
            WHEN decision = 'candidate_rejected' THEN 'candidate_rejected'
            WHEN NOT contract_compatible THEN 'incompatible'
            WHEN allow_promotion IS NOT TRUE THEN 'promotion_pending'
            WHEN candidate = champion THEN 'already_champion'
            ELSE 'candidate_promoted'
        END AS verdict,
        if(verdict = 'candidate_promoted', candidate, champion)
    FROM steps
    JOIN queue USING (series_id)
    WHERE turn = step + 1
)
SELECT
    approval_id, series_id, candidate_version, run_id, registry_decision, champion AS champion_version,
    registry_decision = 'candidate_promoted' AS champion_changed,
    if(champion_changed, defender, NULL) AS previous_champion_version
FROM steps
WHERE step > 0
