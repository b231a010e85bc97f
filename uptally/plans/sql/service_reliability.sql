SELECT
    check_name, count(*) AS episodes, bool_or(end_clock IS NULL) AS still_down,
    avg(down_seconds) AS mttr_seconds, max(down_seconds) AS longest_seconds,
    avg(next_start - end_clock) AS mtbf_seconds
FROM (
    SELECT *, lead(start_clock) OVER (PARTITION BY check_name ORDER BY start_clock) AS next_start
    FROM outage_episodes
)
GROUP BY check_name
