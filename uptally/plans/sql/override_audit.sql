SELECT
    otv, b::DATE AS period_start, count(*) AS overrides, count(*) FILTER (ti < k) AS lowered,
    count(*) FILTER (ti > k) AS raised, count(*) FILTER (k IS NULL) AS unweighted,
    count(*) FILTER (ti = 0) AS zeroed, coalesce(sum(k - ti), 0) AS minutes_removed
FROM incident_downtime
WHERE override_minutes IS NOT NULL AND NOT unbalanced
GROUP BY ALL
