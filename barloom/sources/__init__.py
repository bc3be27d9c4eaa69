"""Readers and writers for delivered CSV files, Parquet tables and the bar store."""
