-- The monitored services and who is paid for them.
SELECT check_name, min(owner_id) AS person_uid
FROM sla_owner
WHERE check_name IS NOT NULL
GROUP BY check_name
