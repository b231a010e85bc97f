-- Open spans cut to the periods: each covers the minutes from lo up to hi.
SELECT
    issue_id, b, e,
    greatest(date_trunc('minute', opened), b) AS lo,
    least(date_trunc('minute', coalesce(closed, e)), e) AS hi
FROM work_intervals
JOIN periods ON true
WHERE lo < hi
