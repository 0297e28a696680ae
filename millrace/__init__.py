"""Spark jobs for keyed message topics: counts, tables, task tracking and request/reply."""
