"""Jobs that analyze the sync run log: sent records, receiver responses and receiver state."""
