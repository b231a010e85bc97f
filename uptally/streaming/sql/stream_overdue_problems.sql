SELECT check_name, start_clock, start_clock + 1800 AS due_clock
FROM stream_outage_pairing
WHERE coalesce(down_seconds > 1800, true) AND due_clock < (SELECT max(clock) FROM alert_events)
