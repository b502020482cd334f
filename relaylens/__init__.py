"""Spark jobs for analyzing remote session data: credentials, relay traffic and SQL history.

Entry points, each a function of ``(spark, data_dir)``, live in ``jobs``, ``queries`` and
``streaming``. They are built from ``operators`` (DataFrame transformations), ``functions`` (Column
expressions), ``sources`` (readers and writers) and ``plans`` (size checks and lineage truncation).
"""

__version__ = "0.1.0"
