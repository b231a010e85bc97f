-- The downtime that incidents are charged with, and the availability that it leaves.
WITH charged AS (
    SELECT *, weight * in_work_minutes AS k, coalesce(override_minutes, k) AS ti
    FROM component_minutes
    WHERE issue_type = 'Инцидент' AND resolution IS DISTINCT FROM 2
)
SELECT *, 1 - sum(ti) OVER (PARTITION BY component_id, b, e) / 43200 AS q
FROM charged
