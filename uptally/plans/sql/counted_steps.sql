WITH logged AS (
    SELECT m.issue_id, b, e, ddate, state, numb, max(numb) OVER (PARTITION BY m.issue_id, b) AS top
    FROM period_minutes m
    LEFT JOIN status_steps s ON s.issue_id = m.issue_id AND kept AND ddate >= b AND ddate <= e
), terms AS (
    SELECT issue_id, b, 'logged' AS origin, ddate, state, count(state) AS n
    FROM logged
    GROUP BY issue_id, b, ddate, state
    UNION ALL
    SELECT issue_id, b, 'period_start', b, 1,
        if(count(*) FILTER (state = 1) = 0, 1, count(*) FILTER (state = 5 AND numb = 1))
    FROM logged
    GROUP BY issue_id, b
    UNION ALL
    SELECT issue_id, b, 'period_end', e, 5,
        if(count(state) = 0, 1, count(*) FILTER (state = 1 AND numb = top))
    FROM logged
    GROUP BY issue_id, b, e
)
SELECT
    issue_id, b::DATE AS period_start, origin, ddate, state, n AS steps,
    if(state = 1, -n, n) * date_diff('minute', TIMESTAMP '1900-01-01', ddate) AS signed_minutes
FROM terms
WHERE n > 0
