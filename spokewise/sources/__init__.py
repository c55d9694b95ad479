"""Readers and writers: Parquet tables, CSV trip files and JSON prediction requests."""
