SELECT issue_id, pkey, assignee, opened AS open_since, span_no - 1 AS reopenings
FROM work_intervals
JOIN issues ON id = issue_id
WHERE closed IS NULL AND issuetype = 32 AND resolution IS DISTINCT FROM 2
