"""Acknowledgement-based sync: detect changes, send them, and persist only the accepted rows.

A single run handles any number of companies, each with its own cursor, snapshot and outcome.
"""
