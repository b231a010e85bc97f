WITH named AS (
    SELECT
        triggerid, check_name, min(clock) AS first_clock, max(clock) AS last_clock,
        count(DISTINCT (monitor, alertid)) AS deliveries,
        check_name IN (SELECT check_name FROM services) AS is_service
    FROM classified_alerts
    WHERE check_name != ''
    GROUP BY triggerid, check_name
)
SELECT *, NOT is_service AND bool_or(is_service) OVER (PARTITION BY triggerid) AS missed
FROM named
QUALIFY count(*) OVER (PARTITION BY triggerid) > 1
