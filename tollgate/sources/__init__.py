"""Scans of the raw inputs: Parquet tables, monthly trip files, CSV and JSON."""
