-- uses: typed_charges
WITH named AS (
    SELECT charge_period_start::DATE AS day, service_name, billed_cost
    FROM typed_charges
    WHERE day IS NOT NULL AND service_name IS NOT NULL
),
changes AS (
    SELECT
        charge_date,
        service_name,
        coalesce(sum(billed_cost) FILTER (day < charge_date), 0) AS previous_cost,
        coalesce(sum(billed_cost) FILTER (day = charge_date), 0) AS day_cost,
        round(day_cost - previous_cost, 6) AS cost_change
    FROM (SELECT day AS charge_date FROM named INTERSECT SELECT day + 1 FROM named)
    JOIN named ON day BETWEEN charge_date - 1 AND charge_date
    GROUP BY charge_date, service_name
)
SELECT
    charge_date,
    direction,
    row_number() OVER (
        PARTITION BY charge_date, direction
        ORDER BY if(direction = 'lowest', cost_change, -cost_change), service_name
    )::INT AS mover_rank,
    service_name, previous_cost, day_cost, cost_change
FROM (SELECT *, unnest(['lowest', 'highest']) AS direction FROM changes)
QUALIFY mover_rank <= 15
