-- uses: split_hours
WITH training AS (
    SELECT series_id, estimated_cost_index AS x FROM split_hours WHERE split_name = 'train'
),
described AS (
    SELECT
        series_id, count(*) AS training_sample_count, min(x) AS minimum, max(x) AS maximum, avg(x) AS mean,
        stddev_pop(x) AS standard_deviation,
        list_sort(list_distinct(list_transform(
            quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]), lambda q: round(q, 9)
        ))) AS deciles
    FROM training
    GROUP BY series_id
    HAVING count(*) >= 30
),
bins AS (
    SELECT *, unnest(range(len(edges) + 1))::INT AS bin_index, unnest([NULL] || edges) AS lower_edge, unnest(edges) AS upper_edge
    FROM (
        SELECT *, greatest(0.01 * mean, 1e-6) AS margin, if(len(deciles) >= 3, deciles[2:-2], [mean - margin, mean + margin]) AS edges
        FROM described
    )
)
SELECT
    series_id, bin_index, lower_edge, upper_edge,
    avg((x >= coalesce(lower_edge, '-inf') AND x < coalesce(upper_edge, 'inf'))::INT) AS expected_proportion,
    training_sample_count, minimum, maximum, mean, standard_deviation
FROM bins
JOIN training USING (series_id)
GROUP BY ALL
