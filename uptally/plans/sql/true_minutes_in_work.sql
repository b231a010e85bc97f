SELECT
    issue_id, b::DATE AS period_start, sum(date_diff('minute', lo, hi))::BIGINT AS true_minutes,
    count(*) AS spans
FROM month_spans
GROUP BY ALL
