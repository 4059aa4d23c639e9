-- uses: read_profiles
SELECT
    series_id, problem IS NULL AS usable, problem, if(usable, len(expected), NULL)::INT AS bin_count,
    if(usable, training_sample_count, NULL) AS reference_sample_count
FROM read_profiles
