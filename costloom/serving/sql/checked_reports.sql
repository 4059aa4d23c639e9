SELECT DISTINCT
    report_id, lower(prediction_id) AS addressee, actual_next_hour_cost AS reported, received_at,
    CASE
        WHEN regexp_full_match(addressee, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') IS NOT TRUE
            THEN 'invalid_id'
        WHEN (isfinite(reported) AND reported >= 0) IS NOT TRUE THEN 'invalid_cost'
    END AS problem
FROM actual_reports
