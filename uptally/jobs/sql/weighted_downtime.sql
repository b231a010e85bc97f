SELECT
    issue_id, component_id, b::DATE AS period_start, pkey, in_work_minutes, last_close, unbalanced,
    weight AS factor, k, override_minutes IS NOT NULL AS overridden, ti
FROM incident_downtime
