SELECT b, b + INTERVAL 7 DAY AS e
FROM range(TIMESTAMP '2013-01-07', TIMESTAMP '2014-06-24', INTERVAL 7 DAY) AS mondays(b)
UNION ALL
SELECT b, b + INTERVAL 3 MONTH
FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2014-07-01', INTERVAL 3 MONTH) AS firsts(b)
