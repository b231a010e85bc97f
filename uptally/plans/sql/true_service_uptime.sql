SELECT
    s.check_name, b::DATE AS period_start, coalesce(sum(d.down_seconds), 0)::BIGINT AS down_seconds,
    1 - coalesce(sum(d.down_seconds), 0) / date_diff('second', b, e) AS uptime,
    greatest(0, 7000 * (1 - coalesce(sum(d.down_seconds), 0) / 10368)) AS bonus
FROM services s
JOIN uptime_months ON b < TIMESTAMP '2014-07-01'
LEFT JOIN error_budget_burn d ON d.check_name = s.check_name AND burn_date >= b AND burn_date < e
GROUP BY s.check_name, b, e
