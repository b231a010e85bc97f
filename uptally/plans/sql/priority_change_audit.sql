-- A version governs the minutes that start within it; the first one also all earlier minutes.
WITH grades AS (
    SELECT
        issue_id, priority AS grade,
        if(version = 1, NULL, date_trunc('minute', valid_from + INTERVAL 59999999 MICROSECOND)) AS since,
        date_trunc('minute', valid_to + INTERVAL 59999999 MICROSECOND) AS until
    FROM issue_versions
), graded AS (
    SELECT
        issue_id, b, grade, priority::VARCHAR AS present,
        date_diff('minute', greatest(lo, since), least(hi, until)) AS minutes
    FROM month_spans
    JOIN grades USING (issue_id)
    JOIN issues ON id = issue_id
    WHERE issuetype = 32 AND resolution IS DISTINCT FROM 2 AND minutes > 0
), weights AS (
    SELECT component_id, priority_id::VARCHAR AS code, max(factor) AS weight
    FROM sla_factor
    GROUP BY ALL
)
SELECT
    issue_id, c.component_id, b::DATE AS period_start, sum(minutes)::BIGINT AS open_minutes,
    (sum(minutes) FILTER (grade IS DISTINCT FROM present))::BIGINT AS regraded_minutes,
    sum(minutes * coalesce(w.weight, 0)) AS k_then, sum(minutes * coalesce(n.weight, 0)) AS k_now,
    scaled * (k_then - k_now) / 43200 AS saved
FROM graded
JOIN issue_components c USING (issue_id)
JOIN tariff_sheets t ON t.component_id = c.component_id
LEFT JOIN weights w ON w.component_id = c.component_id AND w.code = grade
LEFT JOIN weights n ON n.component_id = c.component_id AND n.code = present
GROUP BY issue_id, c.component_id, b, scaled
HAVING regraded_minutes > 0
