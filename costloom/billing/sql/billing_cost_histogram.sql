-- uses: typed_charges
WITH scaled AS (
    SELECT unnest(['raw', 'log1p']) AS scale_name, unnest([billed_cost, ln(1 + billed_cost)]) AS x
    FROM typed_charges
    WHERE billed_cost > 0
),
ranges AS (
    SELECT scale_name, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM scaled
    GROUP BY scale_name
),
bins AS (
    SELECT
        scale_name, n::INT AS bin_index,
        low + n * ((high - low) / 100) AS lower_edge,
        low + (n + 1) * ((high - low) / 100) AS upper_edge
    FROM (SELECT *, unnest(range(100)) AS n FROM ranges)
)
SELECT bins.*, count(x) AS record_count
FROM bins
LEFT JOIN scaled
    ON scaled.scale_name = bins.scale_name AND x >= lower_edge AND x < if(bin_index = 99, 'inf', upper_edge)
GROUP BY ALL
