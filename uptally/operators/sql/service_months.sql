-- The paired outage minutes of every service and month.
SELECT s.check_name, s.person_uid, m.b, sum(date_diff('second', starttime, endtime)) / 60 AS minutes
FROM services s
JOIN uptime_months m ON true
LEFT JOIN service_outages o ON o.check_name = s.check_name AND o.period_start = m.b
GROUP BY ALL
