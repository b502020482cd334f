"""Structured Streaming jobs.

Each job has two entry points. One takes streaming DataFrames and a ``StreamRun`` and runs on live
input. The other takes ``(spark, data_dir)``, replays a stored table through the first in several
micro-batches, and returns the persisted result.

``sql/<job>.sql`` is an independent reference implementation in DuckDB SQL; tests compare the two.
"""
