-- The distinct events of the monitor in charge, with the number of alerts that carried each.
SELECT check_name, kind, clock, ts AS event_time, count(DISTINCT alertid) AS deliveries
FROM classified_alerts
WHERE check_name != '' AND monitor = if(ts < TIMESTAMP '2014-02-01', 1, 2)
GROUP BY ALL
