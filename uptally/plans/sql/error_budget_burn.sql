WITH calendar AS (
    SELECT dawn::DATE AS burn_date, epoch(dawn)::BIGINT AS lo, lo + 86400 AS hi
    FROM range(TIMESTAMP '2013-02-01', TIMESTAMP '2014-07-01', INTERVAL 1 DAY) AS dawns(dawn)
), daily AS (
    SELECT
        check_name, burn_date,
        sum(least(coalesce(end_clock, hi), hi) - greatest(start_clock, lo))::BIGINT AS down_seconds
    FROM outage_episodes
    JOIN services USING (check_name)
    JOIN calendar ON start_clock < hi AND coalesce(end_clock, hi) > lo
    GROUP BY ALL
), running AS (
    SELECT *, date_trunc('month', burn_date) AS b,
        (sum(down_seconds) OVER (PARTITION BY check_name, b ORDER BY burn_date))::BIGINT AS used
    FROM daily
    WHERE down_seconds > 0
)
SELECT
    check_name, burn_date, down_seconds, used AS month_seconds, 10368 - used AS budget_left,
    burn_date IS NOT DISTINCT FROM
        min(burn_date) FILTER (used >= 10368) OVER (PARTITION BY check_name, b) AS exhausted
FROM running
