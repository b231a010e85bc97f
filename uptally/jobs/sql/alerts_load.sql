FROM alert_events
