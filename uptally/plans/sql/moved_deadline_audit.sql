WITH moved AS (
    SELECT pkey, ts, groupid, author, newvalue, oldvalue
    FROM field_changes
    JOIN changegroup edit ON edit.id = groupid
    JOIN issues ON issues.id = issue_id
    WHERE field = 'duedate'
), firsts AS (
    SELECT pkey, try_cast(value AS DATE) AS first_due
    FROM (SELECT *, unnest([oldvalue, newvalue]) AS value, unnest([1, 2]) AS side FROM moved)
    WHERE first_due::VARCHAR = value AND length(value) = 10
    QUALIFY row_number() OVER (
        PARTITION BY pkey ORDER BY ts, groupid, newvalue NULLS FIRST, oldvalue NULLS FIRST, side
    ) = 1
), repriced AS (
    SELECT
        pkey, closed, assignee, duedate, first_due, issue_price,
        if(closed::DATE <= first_due, 50, -500) AS first_price,
        coalesce(issue_price, 0) - first_price AS gain
    FROM deadline_report
    JOIN firsts USING (pkey)
    WHERE gain != 0
)
SELECT
    repriced.*, count(DISTINCT groupid) AS moves, bool_or(ts > closed) AS after_close,
    bool_or(author IS NOT DISTINCT FROM assignee) AS by_assignee
FROM repriced
JOIN moved USING (pkey)
GROUP BY ALL
