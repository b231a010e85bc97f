WITH compared AS (
    SELECT
        *, coalesce(clock - lag(clock) OVER in_order > 600, true) AS begins,
        kind != lag(kind) OVER in_order AS turns
    FROM alert_events
    WINDOW in_order AS (PARTITION BY check_name ORDER BY clock, kind DESC)
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY check_name ORDER BY clock, kind DESC) AS burst
    FROM compared
)
SELECT
    check_name, min(clock) AS start_clock, max(clock) AS end_clock,
    count(*) FILTER (kind = 'PROBLEM') AS problems, count(*) FILTER (turns AND NOT begins) AS flips
FROM numbered
GROUP BY check_name, burst
HAVING flips >= 6
