-- uses: checked_reports, flat_log
SELECT
    report_id,
    CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN prediction_id IS NULL THEN 'unknown_prediction'
        WHEN status = 'completed' THEN 'already_recorded'
        WHEN status IS DISTINCT FROM 'awaiting_actual' THEN 'not_recordable'
        WHEN row_number() OVER (PARTITION BY prediction_id ORDER BY received_at, report_id) = 1 THEN 'recorded'
        ELSE 'already_recorded'
    END AS outcome,
    series_id,
    if(outcome = 'recorded', abs(reported - forecast), NULL) AS absolute_error
FROM checked_reports
LEFT JOIN flat_log ON prediction_id = if(problem IS NULL, addressee, NULL)
