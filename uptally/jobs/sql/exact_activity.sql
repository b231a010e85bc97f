-- The true counts that the activity sketches estimate.
SELECT
    project, grain,
    CASE WHEN grain != 'total' THEN date_trunc(grain, edit.created)::DATE END AS period_start,
    count(*) AS edits, count(DISTINCT issueid) AS active_issues,
    count(DISTINCT author) AS active_people
FROM changegroup edit
JOIN issues ON issues.id = issueid
JOIN unnest(['month', 'year', 'total']) AS grains(grain) ON true
GROUP BY ALL
