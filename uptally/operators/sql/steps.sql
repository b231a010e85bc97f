-- The opens (1) and closes (5) of the issues that still exist.
SELECT issue_id, ts, groupid, if(newvalue = '1', 1, 5) AS state
FROM field_changes
WHERE field = 'status' AND newvalue IN ('1', '5') AND issue_id IN (SELECT id FROM issues)
