SELECT
    component_id, b::DATE AS period_start, count(*) AS incidents, sum(ti) AS downtime, q, target,
    scaled * q + guaranteed AS money, (q - target) / nullif(1 - target, 0) AS quality
FROM incident_downtime
GROUP BY ALL
