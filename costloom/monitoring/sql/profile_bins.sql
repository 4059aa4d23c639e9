-- uses: read_profiles
SELECT
    series_id, model_version, minimum_samples, moderate, significant,
    unnest(range(len(expected)))::INT AS bin_index,
    unnest([NULL] || edges) AS lower_edge,
    unnest(edges) AS upper_edge,
    unnest(expected) AS expected_proportion
FROM read_profiles
WHERE problem IS NULL
