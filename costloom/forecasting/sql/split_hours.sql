-- uses: valid_hours
SELECT
    *,
    floor(0.70::DOUBLE * (hour_count - 2)) AS train_rows,
    floor(0.15::DOUBLE * (hour_count - 2)) AS validation_rows,
    CASE
        WHEN hour_number - 1 <= train_rows THEN 'train'
        WHEN hour_number - 1 <= train_rows + validation_rows THEN 'validation'
        ELSE 'test'
    END AS split_name,
    target_next_hour_cost - estimated_cost_index AS persistence_error
FROM valid_hours
WHERE hour_number NOT IN (1, hour_count) AND hour_count - 2 >= 7
