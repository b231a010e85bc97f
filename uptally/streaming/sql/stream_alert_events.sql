SELECT check_name, kind, clock, event_time FROM alert_events
