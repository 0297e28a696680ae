"""Predefined plans that run each job against a directory of exported tables.

Each plan takes ``(spark, data_dir)`` and returns a batch DataFrame. Jobs write any output to a
temporary workspace, streaming queries run until all input is processed, and results are read back
from that output. The ``*_sql`` modules provide independent reference queries in DuckDB SQL.
"""
