FROM priced_closes WHERE closed BETWEEN TIMESTAMP '2013-01-01' AND TIMESTAMP '2014-07-01'
