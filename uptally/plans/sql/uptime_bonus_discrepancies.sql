SELECT
    t.check_name, t.period_start, round(minutes * 60)::BIGINT AS counted_seconds,
    t.down_seconds AS true_seconds, l.bonus AS paid_bonus, t.bonus AS true_bonus,
    CASE
        WHEN minutes IS NULL THEN 'unpriced'
        WHEN counted_seconds > true_seconds THEN 'overcounted'
        ELSE 'undercounted'
    END AS cause
FROM true_service_uptime t
JOIN service_months m ON m.check_name = t.check_name AND m.b = t.period_start
JOIN uptime_backfill l ON l.component = t.check_name AND l.period_start = t.period_start
WHERE counted_seconds IS DISTINCT FROM true_seconds
