-- uses: split_values
WITH breakpoints AS (
    SELECT
        series_id, feature,
        list_sort(list_distinct(list_transform(
            quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]), lambda q: round(q, 9)
        ))) AS deciles
    FROM split_values
    WHERE split_name = 'validation'
    GROUP BY series_id, feature
),
hits AS (
    SELECT *, (x >= low AND (x < high OR x = high AND high = deciles[-1]))::INT AS hit
    FROM (SELECT *, unnest(deciles[:-2]) AS low, unnest(deciles[2:]) AS high FROM breakpoints WHERE len(deciles) >= 3)
    JOIN split_values USING (series_id, feature)
),
shares AS (
    SELECT
        series_id, feature, low,
        coalesce(nullif(avg(hit) FILTER (split_name = 'validation'), 0), 1e-6) AS e,
        coalesce(nullif(avg(hit) FILTER (split_name = 'test'), 0), 1e-6) AS a
    FROM hits
    GROUP BY ALL
)
SELECT
    series_id, feature, coalesce(sum((a - e) * ln(a / e)), 0) AS psi,
    row_number() OVER (PARTITION BY series_id ORDER BY round(psi, 9) DESC, feature)::INT AS psi_rank
FROM breakpoints
LEFT JOIN shares USING (series_id, feature)
GROUP BY series_id, feature
