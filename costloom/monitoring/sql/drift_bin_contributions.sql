-- uses: inputs_against_bins
SELECT
    series_id, bin_index, lower_edge, upper_edge,
    sum(hit)::BIGINT AS production_count,
    avg(hit) AS production_proportion,
    expected_proportion,
    (greatest(production_proportion, 1e-6) - greatest(expected_proportion, 1e-6))
        * ln(greatest(production_proportion, 1e-6) / greatest(expected_proportion, 1e-6)) AS psi_term
FROM inputs_against_bins
WHERE hit IS NOT NULL
GROUP BY series_id, bin_index, lower_edge, upper_edge, expected_proportion
