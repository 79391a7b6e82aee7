"""Jobs that predict missed visits and rejected records."""
