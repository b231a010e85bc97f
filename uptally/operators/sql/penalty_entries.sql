-- The penalty ledger: each owner's share of the full pay, then the deductions.
WITH owners AS (
    FROM sla_owner WHERE sla_type = 0
), paid AS (
    SELECT component, n, component_id, coalesce(scaled + guaranteed, 0) AS full_pay
    FROM (SELECT component_info AS component, count(*) AS n FROM owners GROUP BY ALL)
    LEFT JOIN named_components USING (component)
    LEFT JOIN tariff_sheets USING (component_id)
)
SELECT
    b AS date_uid, owner_id AS person_uid, 'type of: month bonus' AS issuetype_uid,
    20 AS bonustype_uid, full_pay / n AS bonus, -1::BIGINT AS issueid, b::DATE AS period_start,
    component
FROM paid
JOIN (SELECT DISTINCT component_info, owner_id FROM owners) ON component_info = component
JOIN periods ON true
UNION ALL
SELECT
    coalesce(last_close, TIMESTAMP '1899-12-31'), owner_id, 'type of:' || pkey,
    20, -scaled * ti / 43200 / n, issue_id, b::DATE, paid.component
FROM incident_downtime
JOIN paid USING (component_id)
JOIN owners USING (component_id)
