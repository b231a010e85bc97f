-- The issues that the deadline model scores, and whether each was late.
SELECT issue_id, first_close::DATE > duedate::DATE AS late
FROM issues
JOIN issue_lifecycle ON issue_id = id
WHERE issuetype IN (32, 38) AND late IS NOT NULL AND created >= TIMESTAMP '2014-01-01'
