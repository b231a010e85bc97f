SELECT
    id AS issue_id,
    count(*) FILTER (state = 1) AS opens,
    count(*) FILTER (state = 5) AS closes,
    min(ts) FILTER (state = 1) AS first_open,
    min(ts) FILTER (state = 5) AS first_close,
    max(ts) FILTER (state = 5) AS last_close,
    CASE
        WHEN opens + closes = 0 THEN 'empty'
        WHEN opens = 0 THEN 'never_opened'
        WHEN closes = 0 THEN 'never_closed'
        WHEN max(ts) FILTER (state = 1) > last_close THEN 'open_again'
        ELSE 'closed'
    END AS history
FROM issues
LEFT JOIN steps ON steps.issue_id = id
GROUP BY id
