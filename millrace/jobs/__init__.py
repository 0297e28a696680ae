"""Batch jobs that take DataFrames and write to the supplied logs, tables or directories."""
