WITH breaches AS (
    SELECT *, lag(period_start) OVER (PARTITION BY component_id ORDER BY period_start) AS earlier
    FROM monthly_availability
    WHERE target - q > 1e-9
), numbered AS (
    SELECT *, count(*) FILTER (earlier + INTERVAL 1 MONTH IS DISTINCT FROM period_start)
        OVER (PARTITION BY component_id ORDER BY period_start) AS streak
    FROM breaches
)
SELECT
    component_id, min(period_start) AS first_month, max(period_start) AS last_month,
    count(*)::INT AS breach_months, min(q) AS worst_q, last_month = DATE '2014-06-01' AS ongoing
FROM numbered
GROUP BY component_id, streak
