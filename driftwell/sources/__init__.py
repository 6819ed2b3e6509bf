"""Readers and writers for CSV, JSON and Parquet directories, uploaded payloads and the forecast service."""
