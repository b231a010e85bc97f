WITH closes AS (
    SELECT id, closed, r.assignee, issue_price, max(h.n) AS latest
    FROM deadline_report r
    JOIN issues USING (pkey)
    LEFT JOIN handovers h ON h.issue_id = id AND h.ts <= closed
    GROUP BY ALL
)
SELECT
    assignee, if(latest IS NULL, oldvalue, newvalue) AS holder,
    date_trunc('month', closed)::DATE AS period_start, count(*) AS closes,
    coalesce(sum(issue_price), 0)::BIGINT AS pay
FROM closes
JOIN handovers h ON h.issue_id = id AND h.n = coalesce(latest, 1)
WHERE holder IS DISTINCT FROM assignee
GROUP BY 1, 2, 3
