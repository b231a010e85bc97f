WITH linked AS (
    SELECT component_id, id, issuetype, created, first_close
    FROM issues
    JOIN issue_components c ON c.issue_id = id
    JOIN issue_lifecycle l ON l.issue_id = id
    WHERE resolution IS DISTINCT FROM 2
)
SELECT
    c.component_id, date_trunc('month', c.first_close)::DATE AS period_start,
    count(DISTINCT c.id) AS n_changes, count(DISTINCT c.id) FILTER (i.id IS NOT NULL) AS failed,
    count(DISTINCT i.id) AS incidents, failed / n_changes AS failure_rate
FROM (FROM linked WHERE issuetype = 38 AND first_close IS NOT NULL) c
LEFT JOIN (FROM linked WHERE issuetype = 32) i ON i.component_id = c.component_id
    AND i.created > c.first_close AND i.created <= c.first_close + INTERVAL 24 HOUR
GROUP BY 1, 2
