-- uses: inputs_against_bins, read_profiles
WITH shares AS (
    SELECT series_id, count(hit) AS n, greatest(avg(hit), 1e-6) AS p, greatest(expected_proportion, 1e-6) AS e
    FROM (FROM inputs_against_bins QUALIFY dense_rank() OVER (PARTITION BY series_id ORDER BY age) <= 1000)
    GROUP BY series_id, bin_index, expected_proportion
)
SELECT
    series_id,
    coalesce(n, 0) AS production_sample_count,
    if(n > 0 AND n >= minimum_samples, stability, NULL) AS psi,
    CASE
        WHEN psi IS NULL THEN 'insufficient_data'
        WHEN psi < moderate THEN 'stable'
        WHEN psi < significant THEN 'moderate'
        ELSE 'significant'
    END AS status,
    status IN ('moderate', 'significant') AS drift_detected,
    status = 'significant' AS retraining_candidate
FROM read_profiles
LEFT JOIN (SELECT series_id, n, sum((p - e) * ln(p / e)) AS stability FROM shares GROUP BY ALL) USING (series_id)
WHERE problem IS NULL
