SELECT TIMESTAMP '2012-04-01' AS b, TIMESTAMP '2012-05-01' AS e
