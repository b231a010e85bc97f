SELECT TIMESTAMP '2014-06-01' AS b, TIMESTAMP '2014-07-01' AS e
