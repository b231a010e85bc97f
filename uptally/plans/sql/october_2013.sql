SELECT TIMESTAMP '2013-10-01' AS b, TIMESTAMP '2013-11-01' AS e
