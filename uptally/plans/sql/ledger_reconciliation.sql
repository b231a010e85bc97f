SELECT
    l.component, l.period_start, ledger_total, coalesce(a.money, m.max_money, 0) AS report_money,
    abs(ledger_total - report_money) <= 0.01 AS balanced
FROM (
    SELECT component, period_start, sum(bonus) AS ledger_total FROM penalty_entries GROUP BY ALL
) l
LEFT JOIN named_components c ON c.component = l.component
LEFT JOIN max_money m ON m.component_id = c.component_id
LEFT JOIN monthly_availability a
    ON a.component_id = c.component_id AND a.period_start = l.period_start
