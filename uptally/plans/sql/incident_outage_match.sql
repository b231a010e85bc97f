WITH raised AS (
    SELECT DISTINCT check_name, i.id, epoch(date_trunc('second', created))::BIGINT AS clock
    FROM sla_owner
    JOIN nodeassociation ON sink_node_id = component_id AND association_type = 'IssueComponent'
    JOIN issues i ON i.id = source_node_id AND issuetype = 32
)
SELECT
    o.check_name, start_clock, end_clock, count(id) AS incidents,
    first(id ORDER BY clock, id) AS first_issue_id, min(clock) - start_clock AS lag_seconds
FROM outage_episodes o
JOIN services USING (check_name)
LEFT JOIN raised r ON r.check_name = o.check_name
    AND clock >= start_clock AND (end_clock IS NULL OR clock <= end_clock + 1800)
GROUP BY o.check_name, start_clock, end_clock
