-- The account that each username stands for.
SELECT username, min(id) AS person_uid FROM userbase GROUP BY username
