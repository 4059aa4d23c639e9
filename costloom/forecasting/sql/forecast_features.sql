-- uses: features_of_every_row, valid_hours
SELECT features.*, target_next_hour_cost
FROM features_of_every_row AS features
JOIN valid_hours USING (series_id, time_bucket)
WHERE hour_number NOT IN (1, hour_count)
