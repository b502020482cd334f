"""Capture physical plans as text, for logging and for plan assertions in tests."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
