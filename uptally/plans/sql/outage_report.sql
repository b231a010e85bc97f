FROM service_outages WHERE period_start >= DATE '2014-02-01'
