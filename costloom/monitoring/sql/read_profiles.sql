WITH parsed AS (
    SELECT
        *,
        CASE WHEN json_valid(reference_profile) THEN
            if(json_type(reference_profile) = 'OBJECT', reference_profile::JSON, NULL)
        END AS document,
        document -> '$.features.estimated_cost_index' AS described,
        ['BIGINT', 'UBIGINT', 'DOUBLE'] AS number_kinds
    FROM deployments
),
numbers AS (
    SELECT
        *,
        list_transform(
            [json_extract(described, '$.internal_bin_edges[*]'),
             json_extract(described, '$.expected_bin_proportions[*]'),
             json_extract(document, ['$.minimum_production_samples', '$.psi_thresholds.moderate',
                                     '$.psi_thresholds.significant'])],
            lambda items: list_transform(
                items, lambda item: if(list_contains(number_kinds, json_type(item)), try_cast(item AS DOUBLE), NULL)
            )
        ) AS lists
    FROM parsed
)
SELECT
    series_id,
    model_version,
    lists[1] AS edges,
    lists[2] AS expected,
    coalesce(lists[3][1], 30) AS minimum_samples,
    coalesce(lists[3][2], 0.10) AS moderate,
    coalesce(lists[3][3], 0.25) AS significant,
    if(json_type(described, '$.training_sample_count') IN ('BIGINT', 'UBIGINT'),
       try_cast(described ->> '$.training_sample_count' AS BIGINT), NULL) AS training_sample_count,
    CASE
        WHEN reference_profile IS NULL THEN 'missing_profile'
        WHEN document IS NULL THEN 'unreadable_profile'
        WHEN NOT list_has_all(json_keys(document), ['schema_version', 'minimum_production_samples', 'psi_thresholds'])
            OR json_type(document, '$.features') IS DISTINCT FROM 'OBJECT' THEN 'missing_sections'
        WHEN (document ->> '$.registered_model') IS DISTINCT FROM registered_model
            OR (document ->> '$.model_version') IS DISTINCT FROM model_version THEN 'model_mismatch'
        WHEN json_type(described) IS DISTINCT FROM 'OBJECT' THEN 'missing_feature'
        WHEN (
            json_type(described, '$.internal_bin_edges') = 'ARRAY'
            AND len(list_filter(edges, lambda edge, i: isfinite(edge) AND (i = 1 OR edge > edges[i - 1]))) = len(edges)
            AND len(expected) = len(edges) + 1
            AND list_count(expected) = len(expected)
            AND abs(list_sum(expected) - 1) <= 1e-5
        ) IS NOT TRUE THEN 'bad_bins'
    END AS problem
FROM numbers
