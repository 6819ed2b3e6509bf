"""Parquet-backed tables with load history, and their maintenance jobs."""
