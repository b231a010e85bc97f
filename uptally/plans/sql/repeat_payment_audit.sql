WITH paid AS (
    SELECT 'piece_rate' AS scheme, pkey, period_start, bonus
    FROM piece_rate_backfill
    JOIN issues ON id = issueid
    UNION ALL
    SELECT 'deadline', pkey, date_trunc('month', closed)::DATE, issue_price FROM deadline_report
)
SELECT
    scheme, pkey, count(*) AS payments, count(DISTINCT period_start) AS paid_months,
    min(period_start) AS first_month, max(period_start) AS last_month, sum(bonus) AS total_paid
FROM paid
WHERE bonus IS NOT NULL
GROUP BY ALL
HAVING payments >= 2
