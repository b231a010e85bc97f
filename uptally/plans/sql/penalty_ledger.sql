-- periods: october_2013
FROM penalty_entries
