"""Readers for CSV files, Parquet folders and database tables."""
