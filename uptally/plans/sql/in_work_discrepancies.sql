SELECT
    issue_id, period_start, coalesce(c.in_work_minutes, 0) AS charged_minutes,
    coalesce(t.true_minutes, 0) AS true_minutes,
    CASE
        WHEN c.in_work_minutes IS NULL THEN 'missed'
        WHEN c.unbalanced THEN 'unbalanced'
        WHEN coalesce(t.true_minutes, 0) = 0 THEN 'phantom'
        ELSE 'miscounted'
    END AS cause
FROM issue_month_minutes c
FULL JOIN true_minutes_in_work t USING (issue_id, period_start)
WHERE coalesce(c.in_work_minutes, 0) != coalesce(t.true_minutes, 0)
