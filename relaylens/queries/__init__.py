"""Analytical queries over the session tables, organized by type of relational operation.

``sql/<query>.sql`` is an independent DuckDB implementation of each query; tests compare the results.
"""
