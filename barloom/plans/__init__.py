"""Predefined plans with default settings. Each takes a SparkSession and a directory of exported tables.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries; tests compare their results.
"""
