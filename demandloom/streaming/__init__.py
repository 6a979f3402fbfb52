"""Incremental panel updates that avoid reprocessing the full history on every run.

Late data is always accepted, so there are no watermarks. State holds one entry per result row, never raw rows.
"""
