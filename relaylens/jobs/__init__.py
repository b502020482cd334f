"""Batch jobs for credentials, sessions, relay traffic and usage.

``sql/<job>.sql`` is an independent reference implementation in DuckDB SQL; the tests compare its
result with the job's.
"""
