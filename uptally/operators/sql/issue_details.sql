-- Issues with the names of their codes and their two custom fields.
SELECT
    i.*, i.id AS issue_id, t.pname AS issue_type, p.pname AS priority_name,
    s.pname AS status_name, f.otv, f.override_minutes
FROM issues i
LEFT JOIN issue_codes t ON t.kind = 'issuetype' AND t.code = i.issuetype
LEFT JOIN issue_codes p ON p.kind = 'priority' AND p.code = i.priority
LEFT JOIN issue_codes s ON s.kind = 'issuestatus' AND s.code = i.issuestatus
LEFT JOIN (
    SELECT
        issue,
        max(stringvalue) FILTER (customfield = 10510) AS otv,
        max(numbervalue) FILTER (customfield = 11020) AS override_minutes
    FROM customfieldvalue
    GROUP BY issue
) f ON f.issue = i.id
