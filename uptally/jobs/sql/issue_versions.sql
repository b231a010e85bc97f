WITH logged AS (
    SELECT issue_id, field, ts, oldvalue, newvalue, row_number() OVER (
        PARTITION BY issue_id, field ORDER BY ts, groupid, newvalue NULLS FIRST, oldvalue NULLS FIRST
    ) AS n
    FROM field_changes
    WHERE field IN ('status', 'assignee', 'priority', 'resolution')
), moments AS (
    SELECT id AS issue_id, created AS valid_from FROM issues
    UNION
    SELECT issue_id, ts FROM logged JOIN issues ON id = issue_id WHERE ts > created
), asked AS (
    SELECT
        issue_id, valid_from, unnest(['status', 'assignee', 'priority', 'resolution']) AS field,
        unnest([issuestatus::VARCHAR, assignee, priority::VARCHAR, resolution::VARCHAR]) AS own
    FROM moments JOIN issues ON id = issue_id
), answered AS (
    SELECT
        a.issue_id, a.valid_from, a.field,
        CASE WHEN l.n IS NOT NULL THEN l.newvalue WHEN f.n IS NOT NULL THEN f.oldvalue ELSE own END
            AS value
    FROM asked a
    ASOF LEFT JOIN (FROM logged QUALIFY n = max(n) OVER (PARTITION BY issue_id, field, ts)) l
        ON l.issue_id = a.issue_id AND l.field = a.field AND a.valid_from >= l.ts
    LEFT JOIN (FROM logged WHERE n = 1) f ON f.issue_id = a.issue_id AND f.field = a.field
), states AS (
    SELECT
        issue_id, valid_from,
        max(value) FILTER (field = 'status') AS status,
        max(value) FILTER (field = 'assignee') AS assignee,
        max(value) FILTER (field = 'priority') AS priority,
        max(value) FILTER (field = 'resolution') AS resolution
    FROM answered
    GROUP BY ALL
), differing AS (
    FROM states
    QUALIFY [status, assignee, priority, resolution] IS DISTINCT FROM lag(
        [status, assignee, priority, resolution]
    ) OVER (PARTITION BY issue_id ORDER BY valid_from)
)
SELECT
    issue_id, row_number() OVER in_order AS version, valid_from,
    lead(valid_from) OVER in_order AS valid_to, status, assignee, priority, resolution
FROM differing
WINDOW in_order AS (PARTITION BY issue_id ORDER BY valid_from)
