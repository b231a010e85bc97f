-- Every changed field with the issue and time of its edit.
SELECT edit.issueid AS issue_id, edit.created AS ts, item.*
FROM changeitem item
JOIN changegroup edit ON edit.id = item.groupid
