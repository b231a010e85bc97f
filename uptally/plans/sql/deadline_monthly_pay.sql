SELECT
    user_name, b::DATE AS period_start, count(*) FILTER (issue_price = 50) AS on_time,
    count(*) FILTER (issue_price = -500) AS late,
    count(closed) FILTER (issue_price IS NULL) AS undated, 50 * on_time - 500 * late AS pay
FROM (SELECT DISTINCT user_name FROM group_members)
JOIN periods ON true
LEFT JOIN deadline_report ON assignee = user_name AND closed >= b AND closed <= e
GROUP BY user_name, b
