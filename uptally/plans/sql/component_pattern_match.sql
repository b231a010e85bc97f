SELECT
    pattern, component_id, count(*) FILTER (component_info LIKE pattern) AS matched_rows,
    count(*) AS owner_rows
FROM sla_owner
JOIN unnest(['%', 'Database - %', '%nas_%', 'Кассы%', '%(old)', '%1_']) AS given(pattern) ON true
WHERE sla_type = 3 AND component_id IS NOT NULL
GROUP BY ALL
HAVING matched_rows > 0
