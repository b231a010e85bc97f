-- The checks that get a forecast, and the problems that each then had.
SELECT
    check_name,
    count(*) FILTER (date_trunc('quarter', event_time) = DATE '2014-04-01') AS actual_problems
FROM alert_events
WHERE kind = 'PROBLEM'
GROUP BY check_name
HAVING min(event_time) < TIMESTAMP '2014-04-01'
