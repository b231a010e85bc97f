-- The complete months of tracker pay, each from b to e.
SELECT b, b + INTERVAL 1 MONTH AS e
FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2014-07-01', INTERVAL 1 MONTH) AS months(b)
