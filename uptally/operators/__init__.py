"""DataFrame transformations used to build the reports, ledgers and jobs."""
