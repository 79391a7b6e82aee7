"""Structured Streaming jobs over the source tables.

Each call processes the available files and stops; calling it again with the same ``output`` resumes
from its checkpoint. Rows may arrive out of order and arbitrarily late, so no watermark is set and
state never expires.
"""
