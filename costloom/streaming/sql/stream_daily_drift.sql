-- uses: inputs_against_bins
WITH shares AS (
    SELECT
        series_id, prediction_timestamp_utc::DATE AS prediction_date, minimum_samples, moderate, significant, bin_index,
        count(*) AS sample_count, greatest(avg(hit), 1e-6) AS p, greatest(expected_proportion, 1e-6) AS e
    FROM inputs_against_bins
    WHERE hit IS NOT NULL AND prediction_timestamp_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    series_id,
    prediction_date,
    sample_count,
    if(sample_count >= minimum_samples, sum((p - e) * ln(p / e)), NULL) AS psi,
    CASE
        WHEN psi IS NULL THEN 'insufficient_data'
        WHEN psi < moderate THEN 'stable'
        WHEN psi < significant THEN 'moderate'
        ELSE 'significant'
    END AS status
FROM shares
GROUP BY series_id, prediction_date, sample_count, minimum_samples, moderate, significant
