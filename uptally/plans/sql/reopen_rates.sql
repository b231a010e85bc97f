SELECT
    assignee, count(*) AS closes, count(DISTINCT id) AS closed_issues,
    count(*) FILTER (later.opened <= span.closed + INTERVAL 168 HOUR) AS reopened,
    reopened / closes AS reopen_rate
FROM work_intervals span
JOIN issues ON id = span.issue_id
LEFT JOIN work_intervals later ON later.issue_id = id AND later.span_no = span.span_no + 1
WHERE span.closed IS NOT NULL
GROUP BY assignee
