WITH filled AS (
    SELECT c.id, c.project, p.b, coalesce(a.downtime, 0) AS downtime
    FROM component c
    JOIN periods p ON true
    LEFT JOIN monthly_availability a ON a.component_id = c.id AND a.period_start = p.b
), summed AS (
    SELECT
        cur.id, cur.project, cur.b, cur.downtime,
        sum(past.downtime) FILTER (date_diff('month', past.b, cur.b) < 3) AS d3,
        count(*) FILTER (date_diff('month', past.b, cur.b) < 3) AS n3,
        sum(past.downtime) AS d12,
        count(*) AS n12
    FROM filled cur
    JOIN filled past ON past.id = cur.id AND date_diff('month', past.b, cur.b) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT
    id AS component_id, b::DATE AS period_start, downtime, 1 - d3 / (43200 * n3) AS q_3m,
    1 - d12 / (43200 * n12) AS q_12m,
    rank() OVER (PARTITION BY project, b ORDER BY d3) AS project_rank
FROM summed
