-- periods: april_2012
SELECT
    component_id, component, b::DATE AS period_start, id, pkey, summary, priority_name AS pname,
    in_work_minutes, otv, created, weight AS factor
FROM component_minutes
WHERE issue_type = 'Инцидент' AND resolution != 2
