-- Every close that the deadline scheme rewards or fines, over all history.
SELECT
    pkey, issue_type, status_name AS status, created, closed, duedate, reporter,
    (closed::DATE - duedate::DATE)::INT AS days_late,
    CASE WHEN days_late > 0 THEN -500 WHEN days_late IS NOT NULL THEN 50 END AS issue_price,
    assignee, summary
FROM (SELECT DISTINCT issue_id, ts AS closed FROM field_changes WHERE newvalue = '5')
JOIN issue_details USING (issue_id)
WHERE project = 10070 AND issuetype IN (32, 38) AND resolution = 1
    AND assignee IS NOT NULL AND issue_type IS NOT NULL AND status_name IS NOT NULL
    AND issue_id IN (SELECT source_node_id FROM nodeassociation)
    -- The issues that are exempt from the scheme.
    AND pkey NOT IN (
        'INFR-12134', 'INFR-11157', 'INFR-8686', 'INFR-12393', 'INFR-12418', 'INFR-12403',
        'INFR-8223'
    )
