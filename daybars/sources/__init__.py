"""Readers and writers for input tables, CSV files, persisted results and SQL databases."""
