-- Each service's problems per month, with the month's first recovery at or after them.
WITH heard AS (
    SELECT DISTINCT check_name, b, kind, clock, ts
    FROM classified_alerts
    JOIN services USING (check_name)
    JOIN uptime_months ON ts >= b AND ts <= e
    WHERE monitor = if(b < TIMESTAMP '2014-02-01', 1, 2)
)
SELECT p.check_name, p.b::DATE AS period_start, p.clock, p.ts AS starttime, ok.ts AS endtime
FROM (FROM heard WHERE kind = 'PROBLEM') p
ASOF LEFT JOIN (FROM heard WHERE kind = 'OK') ok
    ON ok.check_name = p.check_name AND ok.b = p.b AND p.clock <= ok.clock
