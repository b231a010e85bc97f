-- periods: october_2013
FROM piece_rate_entries
