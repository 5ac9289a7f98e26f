"""Named queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries that write data use a fresh workspace and return the result read back from it.
"""
