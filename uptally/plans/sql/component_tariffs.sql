SELECT
    t.*,
    greatest(1, (SELECT count(*) FROM sla_owner WHERE sla_type = 0 AND component_info = c.cname))
        AS penalty_owners,
    greatest(1, (SELECT count(*) FROM sla_owner o WHERE sla_type = 3 AND o.component_id = c.id))
        AS fixed_owners
FROM component c
JOIN tariff_sheets t ON t.component_id = c.id
