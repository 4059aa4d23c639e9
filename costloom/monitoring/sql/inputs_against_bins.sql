-- uses: profile_bins, flat_log
-- Every monitored input beside every bin of its profile. A hit is null for a non-finite input.
SELECT
    bins.*, prediction_timestamp_utc, age,
    if(isfinite(input), (input >= coalesce(lower_edge, '-inf') AND input < coalesce(upper_edge, 'inf'))::INT, NULL) AS hit
FROM profile_bins AS bins
JOIN flat_log USING (series_id, model_version)
WHERE input IS NOT NULL
