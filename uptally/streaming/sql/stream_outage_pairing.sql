SELECT
    p.check_name, p.clock AS start_clock, ok.clock AS end_clock, ok.clock - p.clock AS down_seconds
FROM (FROM alert_events WHERE kind = 'PROBLEM') p
ASOF LEFT JOIN (FROM alert_events WHERE kind = 'OK') ok
    ON ok.check_name = p.check_name AND p.clock <= ok.clock
