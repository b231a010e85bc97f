SELECT
    c.component_id, priority, count(*) AS incidents, count(override_minutes) AS overridden,
    max(created) AS last_created,
    EXISTS (FROM sla_owner o WHERE o.component_id = c.component_id AND sla_type IN (0, 1))
        AS affects_pay
FROM issue_details
JOIN issue_components c USING (issue_id)
WHERE issuetype = 32 AND resolution IS DISTINCT FROM 2 AND NOT EXISTS (
    FROM sla_factor f
    WHERE f.component_id = c.component_id AND priority_id = priority AND factor IS NOT NULL
)
GROUP BY c.component_id, priority
