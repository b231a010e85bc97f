SELECT
    triggerid, time_bucket(INTERVAL 15 MINUTE, ts) - back * INTERVAL 15 MINUTE AS window_start,
    count(*) AS deliveries, min(clock) AS first_clock, max(clock) AS last_clock
FROM alert_deliveries
JOIN range(4) AS slides(back) ON true
GROUP BY ALL
HAVING deliveries >= 20
