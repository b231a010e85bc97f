-- The latest change of each tracked field of each issue.
SELECT issue_id AS issueid, field, newvalue, ts AS changed_at, groupid
FROM field_changes
WHERE field IN ('status', 'assignee', 'priority', 'resolution')
QUALIFY 1 = row_number() OVER (
    PARTITION BY issue_id, field ORDER BY ts DESC, groupid DESC, newvalue DESC NULLS LAST
)
