WITH ordered AS (
    SELECT issue_id, ts, state, row_number() OVER in_order AS n, lag(state) OVER in_order AS was
    FROM steps
    WINDOW in_order AS (PARTITION BY issue_id ORDER BY ts, groupid, state)
)
SELECT
    o.issue_id, row_number() OVER (PARTITION BY o.issue_id ORDER BY o.n) AS span_no,
    o.ts AS opened, c.ts AS closed, date_diff('minute', o.ts, c.ts) AS span_minutes
FROM (FROM ordered WHERE state = 1 AND was IS DISTINCT FROM 1) o
ASOF LEFT JOIN (FROM ordered WHERE state = 5) c ON c.issue_id = o.issue_id AND o.n < c.n
