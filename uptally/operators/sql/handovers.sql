-- Each issue's changes of assignee, numbered in order.
SELECT *, row_number() OVER (
    PARTITION BY issue_id ORDER BY ts, groupid, newvalue NULLS FIRST, oldvalue NULLS FIRST
) AS n
FROM field_changes
WHERE field = 'assignee'
