-- uses: cost_by_resource
SELECT
    account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY round(net_cost, 6) DESC, resource_id)::INT AS cost_rank,
    resource_id, net_cost AS total_cost, record_count
FROM cost_by_resource
QUALIFY cost_rank <= 15
