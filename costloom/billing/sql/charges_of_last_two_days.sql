-- uses: typed_charges
SELECT *, max(charge_period_start::DATE) OVER () AS last_date, last_date - charge_period_start::DATE AS age
FROM typed_charges
QUALIFY age <= 1
