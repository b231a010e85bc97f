SELECT
    assignee, date_trunc('month', closed)::DATE AS period_start,
    count(*) FILTER (issue_price = 50) AS on_time, count(*) FILTER (issue_price = -500) AS late,
    count(*) FILTER (issue_price IS NULL) AS undated, 50 * on_time - 500 * late AS pay
FROM priced_closes
GROUP BY 1, 2
