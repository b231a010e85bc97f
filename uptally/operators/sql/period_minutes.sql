-- Minutes in work per issue and period, by listing the steps that count and adding them up.
WITH live AS (
    SELECT issue_id, first_close, b, e
    FROM issue_lifecycle
    JOIN periods ON coalesce(last_close >= b, true) AND coalesce(first_open < e, true)
), inside AS (
    SELECT issue_id, b, e, ddate, state, numb, max(numb) OVER (PARTITION BY issue_id, b, e) AS top
    FROM status_steps
    JOIN periods ON ddate >= b AND ddate <= e
    WHERE kept
), padded AS (
    SELECT issue_id, b, e, ddate AS ts, state FROM inside
    UNION ALL
    SELECT issue_id, b, e, e, 5 FROM inside WHERE state = 1 AND numb = top
    UNION ALL
    SELECT issue_id, b, e, b, 1 FROM inside WHERE state = 5 AND numb = 1
)
SELECT
    issue_id, b, e, first_close,
    (
        coalesce(sum(date_diff('minute', TIMESTAMP '1900-01-01', ts)) FILTER (state = 5),
                 date_diff('minute', TIMESTAMP '1900-01-01', e))
        - coalesce(sum(date_diff('minute', TIMESTAMP '1900-01-01', ts)) FILTER (state = 1),
                   date_diff('minute', TIMESTAMP '1900-01-01', b))
    )::BIGINT AS in_work_minutes,
    max(ts) FILTER (state = 5) AS last_close,
    in_work_minutes NOT BETWEEN 0 AND date_diff('minute', b, e) AS unbalanced
FROM live
LEFT JOIN padded USING (issue_id, b, e)
GROUP BY issue_id, b, e, first_close
