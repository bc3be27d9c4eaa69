"""Column expressions for market time, price formulas and CSV parsing. All of them run in the JVM."""
