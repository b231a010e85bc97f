WITH paid AS (
    SELECT person_uid, period_start, scheme, bonus
    FROM bonus_ledger_publish
    WHERE period_start < DATE '2014-07-01'
    UNION ALL
    SELECT person_uid, period_start, 'deadline', pay
    FROM deadline_monthly_pay
    LEFT JOIN accounts ON username = user_name
    WHERE on_time + late + undated > 0
)
SELECT
    person_uid, period_start,
    coalesce(sum(bonus) FILTER (scheme = 'penalty'), 0) AS penalty_pay,
    coalesce(sum(bonus) FILTER (scheme = 'piece_rate'), 0) AS piece_rate_pay,
    coalesce(sum(bonus) FILTER (scheme = 'fixed'), 0) AS fixed_pay,
    coalesce(sum(bonus) FILTER (scheme = 'uptime'), 0) AS uptime_pay,
    coalesce(sum(bonus) FILTER (scheme = 'deadline'), 0) AS deadline_pay,
    coalesce(sum(bonus), 0) AS total_pay,
    count(*) FILTER (bonus IS NULL) AS unpriced_rows
FROM paid
GROUP BY ALL
