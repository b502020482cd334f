"""Helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, transform, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark's subexpression elimination does not apply to lambda bodies, so an expensive expression
    referenced in a lambda would otherwise be recomputed for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def case_when(cases: list[tuple[Column, Column | str]], otherwise: str) -> Column:
    """Return the label of the first ``(condition, label)`` pair whose condition is true."""
    return coalesce(
        *(when(condition, label) for condition, label in cases), lit(otherwise)
    )
