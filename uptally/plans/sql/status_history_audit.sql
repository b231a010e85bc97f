WITH compared AS (
    SELECT
        issue_id, row_number() OVER in_order AS n, newvalue,
        oldvalue IS DISTINCT FROM lag(newvalue) OVER in_order AS jumps,
        ts = lag(ts) OVER in_order AS is_tied
    FROM field_changes
    WHERE field = 'status'
    WINDOW in_order AS (
        PARTITION BY issue_id ORDER BY ts, groupid, newvalue NULLS FIRST, oldvalue NULLS FIRST
    )
)
SELECT
    id AS issue_id, count(n) AS n_changes, count(*) FILTER (n > 1 AND jumps) AS broken,
    count(*) FILTER (is_tied) AS tied,
    n_changes > 0 AND last(newvalue ORDER BY n) IS DISTINCT FROM issuestatus::VARCHAR AS stale
FROM issues
LEFT JOIN compared ON compared.issue_id = id
GROUP BY id, issuestatus
HAVING n_changes = 0 OR broken > 0 OR tied > 0 OR stale
