-- The alerts whose subject is in their monitor's format. The check may still be empty.
WITH parsed AS (
    SELECT *, regexp_extract(subject, '(?s)^(.*):(PROBLEM|OK)$', ['check_name', 'kind']) AS part
    FROM alerts WHERE monitor = 1
    UNION ALL
    SELECT *, regexp_extract(subject, '(?s)^(PROBLEM|OK): (.*)$', ['kind', 'check_name'])
    FROM alerts WHERE monitor = 2
)
SELECT * EXCLUDE (part), part.check_name, part.kind, make_timestamp(clock * 1000000) AS ts
FROM parsed
WHERE part.kind != ''
