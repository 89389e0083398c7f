"""Readers and writers for Parquet tables, raw dataset folders, delivered lines and stored results."""
