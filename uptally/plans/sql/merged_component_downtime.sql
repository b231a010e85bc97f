WITH pieces AS (
    SELECT component_id, b, e, lo, hi
    FROM month_spans
    JOIN issue_components USING (issue_id)
    JOIN issues ON id = issue_id
    WHERE issuetype = 32 AND resolution IS DISTINCT FROM 2
), cuts AS (
    SELECT *, lead(cut) OVER (PARTITION BY component_id, b ORDER BY cut) AS next_cut
    FROM (SELECT DISTINCT component_id, b, unnest([lo, hi]) AS cut FROM pieces)
), covered AS (
    SELECT component_id, b, e, cut, date_diff('minute', cut, next_cut) AS minutes, count(*) AS n
    FROM cuts
    JOIN pieces USING (component_id, b)
    WHERE lo <= cut AND cut < hi
    GROUP BY ALL
)
SELECT
    component_id, b::DATE AS period_start, sum(minutes)::BIGINT AS down_minutes,
    sum(minutes * n)::BIGINT AS summed_minutes, max(n) AS peak_open,
    1 - down_minutes / date_diff('minute', b, e) AS availability
FROM covered
GROUP BY component_id, b, e
