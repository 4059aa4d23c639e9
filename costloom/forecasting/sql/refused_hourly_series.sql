-- uses: series_checks
SELECT
    series_id,
    max(observed) FILTER (check_name = 'row_count') AS row_count,
    list(check_name ORDER BY check_number) FILTER (NOT passes) AS failed_checks
FROM series_checks
GROUP BY series_id
HAVING NOT bool_and(passes)
