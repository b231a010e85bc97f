-- The fixed ledger.
WITH owners AS (
    SELECT *, count(*) OVER (PARTITION BY component_id) AS n FROM sla_owner WHERE sla_type = 3
), listed AS (
    SELECT DISTINCT component_id, component_info AS component FROM owners
), amounts AS (
    SELECT component_id, max(factor) AS amount FROM sla_factor WHERE priority_id = 1000 GROUP BY ALL
)
SELECT
    b AS date_uid, owner_id AS person_uid, 'type of: month bonus' AS issuetype_uid,
    22 AS bonustype_uid, amount / n AS bonus, -1::BIGINT AS issueid, b::DATE AS period_start,
    component
FROM listed
JOIN owners USING (component_id)
LEFT JOIN amounts USING (component_id)
JOIN periods ON true
WHERE component IS NOT NULL
