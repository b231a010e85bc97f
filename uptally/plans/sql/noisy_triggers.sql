SELECT
    monitor, period_start, triggerid, est_rows,
    (sum(est_rows) OVER (PARTITION BY monitor, period_start))::BIGINT AS total_rows
FROM (
    SELECT
        monitor, date_trunc('month', make_timestamp(clock * 1000000))::DATE AS period_start,
        triggerid, count(*) AS est_rows
    FROM alerts
    GROUP BY ALL
)
QUALIFY est_rows * 200 >= total_rows
