"""Jobs that process the archive of stored exports and snapshots."""
