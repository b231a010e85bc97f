-- periods: october_2013
FROM fixed_entries
