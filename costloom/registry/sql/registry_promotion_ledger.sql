-- uses: replayed_ledger
SELECT
    run_id, series_id, candidate AS candidate_version, decision AS registry_decision, champion AS champion_version,
    decision = 'candidate_promoted' AS champion_changed,
    if(champion_changed, defender, NULL) AS previous_champion_version
FROM replayed_ledger
WHERE step > 0
