FROM fixed_entries
