-- uses: valid_hours
WITH RECURSIVE points AS (
    SELECT series_id, time_bucket, hour_number - 1 AS n, estimated_cost_index AS x, target_next_hour_cost AS y
    FROM valid_hours
    WHERE hour_number NOT IN (1, hour_count)
),
challengers AS (
    SELECT series_id, k, if(min(x) < max(x), regr_slope(y, x), 0) AS b, avg(y) - b * avg(x) AS a
    FROM (SELECT series_id, unnest(generate_series(1, (max(n) - 170) // 30)) AS k FROM points GROUP BY series_id)
    JOIN points USING (series_id)
    WHERE n <= 140 + 30 * k
    GROUP BY series_id, k
),
errors AS (
    SELECT series_id, turn.k, line.k AS origin, min(time_bucket) AS test_start, avg(abs(y - (line.a + line.b * x))) AS mae
    FROM challengers AS turn
    JOIN (FROM challengers UNION SELECT series_id, 0, 1, 0 FROM challengers) AS line USING (series_id)
    JOIN points USING (series_id)
    WHERE line.k <= turn.k AND turn.k = (n - 141) // 30
    GROUP BY ALL
),
titles (series_id, round_number, test_start, champion_round, champion_mae, challenger_mae, promoted) AS (
    SELECT DISTINCT series_id, 0, NULL::TIMESTAMPTZ, 0, NULL::DOUBLE, NULL::DOUBLE, false FROM challengers
    UNION ALL
    SELECT
        series_id, champion.k, champion.test_start, champion.origin, champion.mae, challenger.mae,
        champion.mae > 1e-9 AND challenger.mae <= 0.98 * champion.mae
    FROM titles
    JOIN errors AS champion USING (series_id)
    JOIN errors AS challenger USING (series_id)
    WHERE champion.k = round_number + 1 AND champion.origin = if(promoted, round_number, champion_round)
        AND challenger.k = champion.k AND challenger.origin = champion.k
)
SELECT * FROM titles WHERE round_number > 0
