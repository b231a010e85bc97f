SELECT
    component_id, dawn::DATE AS snapshot_date, count(DISTINCT issue_id) AS open_issues,
    count(DISTINCT issue_id) FILTER (issuetype = 32) AS open_incidents, min(opened) AS oldest_opened
FROM work_intervals
JOIN issue_components USING (issue_id)
JOIN issues ON id = issue_id
JOIN range(TIMESTAMP '2013-01-01', TIMESTAMP '2014-07-01', INTERVAL 1 DAY) AS calendar(dawn)
    ON opened <= dawn AND coalesce(closed, 'infinity') > dawn
GROUP BY ALL
