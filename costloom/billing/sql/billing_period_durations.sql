-- uses: typed_charges
SELECT
    floor((epoch_us(charge_period_end) - epoch_us(charge_period_start)) / 1e6)::BIGINT AS duration_seconds,
    count(*) AS record_count,
    row_number() OVER (ORDER BY record_count DESC, duration_seconds)::INT AS count_rank
FROM typed_charges
WHERE duration_seconds IS NOT NULL
GROUP BY duration_seconds
QUALIFY count_rank <= 20
