FROM uptime_backfill
