"""Entity resolution jobs that match patient rows belonging to the same person."""
