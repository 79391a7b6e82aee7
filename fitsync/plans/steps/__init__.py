"""Intermediate results of the extract and sync pipelines.

Use these to inspect the rows after each step when a record looks wrong or is never sent. They
reuse the same transformations as the production jobs.
"""
