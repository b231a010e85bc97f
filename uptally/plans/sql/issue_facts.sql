SELECT
    issue_id, issue_type, priority_name, status_name, coalesce(linked, []) AS components, otv,
    person_uid, override_minutes
FROM issue_details
LEFT JOIN accounts ON username = otv
LEFT JOIN (
    SELECT issue_id, list(component ORDER BY component_id) AS linked
    FROM issue_components
    GROUP BY issue_id
) USING (issue_id)
