SELECT * EXCLUDE (component_id)
FROM piece_rate_entries
WHERE component_id IN (SELECT component_id FROM named_components)
    AND component IN (SELECT component_info FROM sla_owner WHERE sla_type = 1)
