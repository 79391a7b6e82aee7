"""Readers and writers: source tables, stored tables, CSV exports and snapshot documents."""
