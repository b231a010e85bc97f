-- periods: weeks_and_quarters
SELECT
    b::DATE AS period_start, e::DATE AS period_end, component_id, count(*) AS incidents,
    sum(ti) AS downtime, q
FROM incident_downtime
GROUP BY ALL
