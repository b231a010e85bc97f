WITH closes AS (
    SELECT c.issue_id, c.ts AS closed, max(h.n) AS latest
    FROM steps c
    LEFT JOIN handovers h ON h.issue_id = c.issue_id AND h.ts <= c.ts
    WHERE c.state = 5
    GROUP BY ALL
)
SELECT
    c.issue_id, closed,
    CASE WHEN n IS NULL THEN assignee WHEN latest IS NULL THEN oldvalue ELSE newvalue END AS holder,
    assignee, holder IS DISTINCT FROM assignee AS reassigned
FROM closes c
JOIN issues ON id = c.issue_id
LEFT JOIN handovers h ON h.issue_id = c.issue_id AND h.n = coalesce(latest, 1)
