SELECT TIMESTAMP '2012-11-01' AS b, TIMESTAMP '2012-12-01' AS e
