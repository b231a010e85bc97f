-- The piece rate of resolved incidents and changes.
WITH charged AS (
    SELECT
        *,
        CASE issuetype WHEN 32 THEN weight WHEN 38 THEN 0 END AS factor,
        CASE issuetype WHEN 32 THEN incident_price WHEN 38 THEN change_price END AS issue_max_price,
        factor * in_work_minutes AS k,
        coalesce(override_minutes, k) AS ti
    FROM component_minutes
    WHERE issue_type IN ('Инцидент', 'Изменение') AND resolution != 2
        AND (issuetype = 38 AND first_close >= e) IS NOT TRUE
), rated AS (
    SELECT *, 1 - sum(ti) OVER (PARTITION BY component_id, b, e) / 43200 AS q FROM charged
)
SELECT
    *,
    if(issue_type = 'Изменение', 1, (q - target) / nullif(1 - target, 0)) * issue_max_price AS price
FROM rated
WHERE issue_max_price IS DISTINCT FROM 0
