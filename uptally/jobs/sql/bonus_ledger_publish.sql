SELECT *, 'penalty' AS scheme FROM penalty_backfill
UNION ALL SELECT *, 'piece_rate' FROM piece_rate_backfill
UNION ALL SELECT *, 'fixed' FROM fixed_backfill
UNION ALL SELECT *, 'uptime' FROM uptime_backfill
