"""Batch jobs.

Every job takes a SparkSession and the location of the source tables and returns a DataFrame. Jobs
that write data also take ``output``, which defaults to a new path in the shared directory.

Each job's ``.sql`` file is an independent reference implementation in DuckDB SQL. The tests compare
the two results.
"""
