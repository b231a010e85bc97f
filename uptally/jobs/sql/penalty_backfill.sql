FROM penalty_entries
