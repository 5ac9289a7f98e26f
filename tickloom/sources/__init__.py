"""Readers and writers for input tables, CSV files, provider JSON, JDBC and job-managed tables."""
