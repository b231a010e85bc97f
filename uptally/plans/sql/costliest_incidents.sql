WITH totals AS (
    SELECT component_id, issue_id, pkey, scaled, count(*) AS charged_months, sum(ti) AS total_ti
    FROM incident_downtime
    WHERE ti IS NOT NULL AND NOT unbalanced
    GROUP BY ALL
    HAVING total_ti > 0
)
SELECT
    component_id,
    (row_number() OVER (PARTITION BY component_id ORDER BY total_ti DESC, issue_id))::INT AS place,
    issue_id, pkey, charged_months, total_ti,
    total_ti / sum(total_ti) OVER (PARTITION BY component_id) AS share,
    scaled * total_ti / 43200 AS cost
FROM totals
QUALIFY place <= 5
