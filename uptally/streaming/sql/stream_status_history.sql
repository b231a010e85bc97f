SELECT DISTINCT
    groupid, oldvalue, newvalue, issue_id AS issueid, ts AS changed_at,
    coalesce(newvalue IN ('1', '5'), false) AS is_step
FROM field_changes
WHERE field = 'status'
