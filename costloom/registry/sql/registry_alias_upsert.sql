-- uses: replayed_ledger
SELECT
    series_id,
    arg_max(champion, step) AS champion_version,
    arg_max(defender, step) FILTER (decision = 'candidate_promoted') AS previous_champion_version,
    arg_max(candidate, step) AS challenger_version,
    CASE
        WHEN arg_max(decision, step) = 'candidate_rejected' THEN 'rejected_challenger'
        WHEN arg_max(decision, step) = 'promotion_pending' THEN 'approved_challenger'
        WHEN max(step) > 0 THEN 'production_champion'
    END AS challenger_role,
    count(*) FILTER (decision = 'candidate_promoted') AS promotions
FROM replayed_ledger
GROUP BY series_id
