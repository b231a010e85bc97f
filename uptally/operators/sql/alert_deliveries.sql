-- The distinct alerts of the monitor in charge, whatever their subject.
SELECT DISTINCT monitor, alertid, triggerid, clock, make_timestamp(clock * 1000000) AS ts
FROM alerts
WHERE monitor = if(clock < epoch(TIMESTAMP '2014-02-01'), 1, 2)
