-- The months of uptime pay, the unfinished one included.
SELECT b, b + INTERVAL 1 MONTH AS e
FROM range(TIMESTAMP '2013-02-01', TIMESTAMP '2014-08-01', INTERVAL 1 MONTH) AS months(b)
