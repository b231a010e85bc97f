SELECT issue_id, b::DATE AS period_start, in_work_minutes, last_close, unbalanced
FROM period_minutes
