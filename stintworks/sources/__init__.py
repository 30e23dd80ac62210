"""Readers and writers for input tables, raw CSV files, the CSV lake, the warehouse and keyed tables."""
