-- The coded amounts of every existing component.
SELECT
    c.id AS component_id,
    coalesce(max(factor) FILTER (priority_id = 995), 0) AS guaranteed,
    coalesce(max(factor) FILTER (priority_id = 996), 0) AS scaled,
    coalesce(max(factor) FILTER (priority_id = 997), 0) AS target,
    coalesce(max(factor) FILTER (priority_id = 998), 0) AS change_price,
    coalesce(max(factor) FILTER (priority_id = 999), 0) AS incident_price,
    max(factor) FILTER (priority_id = 1000) AS fixed_amount
FROM component c
LEFT JOIN sla_factor f ON f.component_id = c.id
GROUP BY c.id
