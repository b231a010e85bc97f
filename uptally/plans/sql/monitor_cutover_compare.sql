WITH seen AS (
    SELECT DISTINCT monitor, check_name, kind, clock FROM classified_alerts WHERE check_name != ''
), judged AS (
    SELECT *, EXISTS (
        FROM seen other
        WHERE other.check_name = own.check_name AND other.kind = own.kind
            AND other.monitor != own.monitor
            AND other.clock BETWEEN own.clock - 60 AND own.clock + 60
    ) AS is_matched
    FROM seen own
    WHERE clock >= (SELECT min(clock) FROM alerts WHERE monitor = 2)
        AND clock <= (SELECT max(clock) FROM alerts WHERE monitor = 1)
)
SELECT
    check_name, count(*) FILTER (monitor = 1) AS old_events,
    count(*) FILTER (monitor = 2) AS new_events,
    count(*) FILTER (monitor = 1 AND NOT is_matched) AS old_only,
    count(*) FILTER (monitor = 2 AND NOT is_matched) AS new_only, avg(is_matched::INT) AS agreement
FROM judged
GROUP BY check_name
