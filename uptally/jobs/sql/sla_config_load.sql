WITH judged AS (
    SELECT 'sla_factor' AS table_name, component_id, unnest([
        if(component_id IS NULL OR priority_id IS NULL OR factor IS NULL, 'null_value', NULL),
        if(component_id IS NOT NULL AND c.id IS NULL, 'unknown_component', NULL),
        if(code IS NULL AND priority_id NOT BETWEEN 995 AND 1000, 'unknown_code', NULL),
        if(factor < 0, 'negative_factor', NULL),
        if(priority_id = 997 AND factor >= 1, 'bad_target', NULL)
    ]) AS problem
    FROM sla_factor
    LEFT JOIN component c ON c.id = component_id
    LEFT JOIN issue_codes ON kind = 'priority' AND code = priority_id
    UNION ALL
    SELECT 'sla_owner', component_id, unnest([
        if(
            component_id IS NULL OR component_info IS NULL OR sla_type IS NULL OR owner_id IS NULL,
            'null_value', NULL
        ),
        if(component_id IS NOT NULL AND c.id IS NULL, 'unknown_component', NULL),
        if(component_info != cname, 'name_mismatch', NULL),
        if(owner_id IS NOT NULL AND u.id IS NULL, 'unknown_owner', NULL)
    ])
    FROM sla_owner
    LEFT JOIN component c ON c.id = component_id
    LEFT JOIN userbase u ON u.id = owner_id
)
SELECT table_name, component_id, problem, count(*) AS n_rows
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
