-- The incidents that the repair-time model scores, and how long each took.
SELECT issue_id, date_diff('minute', created, first_close) AS actual_minutes
FROM issues
JOIN issue_lifecycle ON issue_id = id
WHERE issuetype = 32 AND first_close >= created AND created >= TIMESTAMP '2014-01-01'
