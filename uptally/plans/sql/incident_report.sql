-- periods: june_2014
SELECT
    component_id, component, b::DATE AS period_start, id, pkey, summary, priority_name AS pname,
    in_work_minutes, otv, created, weight AS factor, ti, k, q, scaled * q + guaranteed AS money
FROM incident_downtime
