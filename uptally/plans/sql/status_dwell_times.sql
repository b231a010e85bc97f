WITH stays AS (
    SELECT
        issuetype, newvalue AS status, lead(newvalue) OVER in_order AS next_status,
        date_diff('minute', ts, lead(ts) OVER in_order) AS minutes
    FROM (
        SELECT DISTINCT issue_id, ts, groupid, newvalue
        FROM field_changes
        WHERE field = 'status' AND newvalue IS NOT NULL
    )
    JOIN issues ON id = issue_id
    WINDOW in_order AS (PARTITION BY issue_id ORDER BY ts, groupid, newvalue)
)
SELECT
    issuetype, status, next_status, count(*) AS stays, sum(minutes)::BIGINT AS total_minutes,
    max(minutes) AS max_minutes, median(minutes)::DOUBLE AS median_minutes
FROM stays
WHERE next_status IS NOT NULL
GROUP BY ALL
