WITH daily AS (
    SELECT triggerid, ts::DATE AS alert_date, count(*) AS deliveries
    FROM alert_deliveries
    GROUP BY ALL
)
SELECT
    d.triggerid, d.alert_date, d.deliveries, avg(coalesce(past.deliveries, 0)) AS base_mean,
    stddev_pop(coalesce(past.deliveries, 0)) AS base_stddev
FROM daily d
JOIN range(1, 29) AS lags(back) ON true
LEFT JOIN daily past ON past.triggerid = d.triggerid AND past.alert_date = d.alert_date - back::INT
WHERE d.deliveries >= 10 AND d.alert_date >= (SELECT min(alert_date) + 28 FROM daily)
GROUP BY d.triggerid, d.alert_date, d.deliveries
HAVING d.deliveries - (base_mean + 3 * base_stddev) > 1e-6
