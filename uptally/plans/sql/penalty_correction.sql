WITH real_downtime AS (
    SELECT c.component_id, period_start, coalesce(override_minutes, true_minutes * (
        SELECT max(factor) FROM sla_factor f
        WHERE f.component_id = c.component_id AND priority_id = priority
    )) AS ti
    FROM true_minutes_in_work
    JOIN issue_details USING (issue_id)
    JOIN issue_components c USING (issue_id)
    WHERE issue_type = 'Инцидент' AND resolution IS DISTINCT FROM 2
), both_ways AS (
    SELECT component, person_uid, period_start, bonus AS counted, 0 AS actual
    FROM penalty_entries
    WHERE issuetype_uid != 'type of: month bonus'
    UNION ALL
    SELECT n.component, owner_id, period_start, 0, -scaled * ti / 43200 / nullif((
        SELECT count(*) FROM sla_owner o WHERE o.sla_type = 0 AND o.component_info = n.component
    ), 0)
    FROM real_downtime
    JOIN named_components n USING (component_id)
    JOIN tariff_sheets USING (component_id)
    JOIN sla_owner USING (component_id)
    WHERE sla_type = 0
)
SELECT
    component, person_uid, period_start, coalesce(sum(counted), 0) AS deducted,
    coalesce(sum(actual), 0) AS true_deduction, true_deduction - deducted AS correction
FROM both_ways
GROUP BY component, person_uid, period_start
HAVING abs(correction) > 0.01
