"""Readers and writers for tables, CSV files, databases and the run log."""
