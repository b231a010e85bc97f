FROM uptime_backfill WHERE period_start >= DATE '2014-02-01'
