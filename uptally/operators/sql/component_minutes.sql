-- Every issue's minutes under each of its components, with the weight of its priority there.
SELECT * EXCLUDE (priority_id, weighted_component)
FROM period_minutes
JOIN issue_details USING (issue_id)
JOIN issue_components USING (issue_id)
JOIN tariff_sheets USING (component_id)
LEFT JOIN (
    SELECT component_id AS weighted_component, priority_id, max(factor) AS weight
    FROM sla_factor
    GROUP BY ALL
) ON weighted_component = component_id AND priority_id = priority
