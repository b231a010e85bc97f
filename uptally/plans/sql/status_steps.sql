WITH numbered AS (
    SELECT issue_id, ts AS ddate, state, count(*) OVER (PARTITION BY issue_id ORDER BY ts) AS numb
    FROM steps
), shadowed AS (
    SELECT DISTINCT issue_id, state, numb + 1 AS numb, true AS is_repeat FROM numbered
)
SELECT issue_id, ddate, state, numb, is_repeat IS NULL AS kept
FROM numbered
LEFT JOIN shadowed USING (issue_id, state, numb)
