-- All span lengths from which the repair percentiles are estimated.
SELECT
    priority, date_trunc('month', closed)::DATE AS period_start,
    list(span_minutes ORDER BY span_minutes) AS lengths
FROM work_intervals
JOIN issues ON id = issue_id
WHERE issuetype = 32 AND closed IS NOT NULL
GROUP BY ALL
