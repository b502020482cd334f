"""Strict string casts that return null unless the entire string matches the expected format.

Spark's built-in casts are more lenient: they parse ``2025`` and ``2025-03-04 anything`` as dates
and accept non-ASCII digits. Each cast here therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, concat, lit, raise_error, when

from relaylens.functions.columns import ColumnOrName, as_column

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TRUE_PATTERN = r"(?i)t|true|y|yes|1"
_FALSE_PATTERN = r"(?i)f|false|n|no|0"


def to_long(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return _trim_and_validate(text, _INTEGER_PATTERN).try_cast("long")


def to_amount(text: ColumnOrName) -> Column:
    """Parse a decimal with up to ten integer digits, rounding to two places with HALF_UP."""
    number = _trim_and_validate(text, _DECIMAL_PATTERN)
    # Check the magnitude first: a decimal cast would fully expand exponents such as e-999999999.
    magnitude = F.abs(number.try_cast("double"))
    rounded = number.try_cast("decimal(12,2)").cast("double")
    return when(magnitude < 0.001, 0.0).when(magnitude < 1e11, rounded)


def to_boolean(text: ColumnOrName) -> Column:
    """Parse t/true/y/yes/1 as true and f/false/n/no/0 as false, ignoring ASCII case."""
    is_true, is_false = (
        _trim_and_validate(text, pattern).isNotNull()
        for pattern in (_TRUE_PATTERN, _FALSE_PATTERN)
    )
    return when(is_true, True).when(is_false, False)


def to_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in year-month-day format."""
    return _trim_and_validate(text, _DATE_PATTERN).try_cast("date")


def require_valid_cast(text: ColumnOrName, converted: Column, type_name: str) -> Column:
    """Return ``converted``, failing the job if ``text`` is non-null but could not be cast."""
    cast_error = raise_error(concat(lit(f"Cannot convert to {type_name}: "), text))
    return coalesce(converted, when(as_column(text).isNotNull(), cast_error))


def _trim_and_validate(text: ColumnOrName, pattern: str) -> Column:
    trimmed = btrim(text, lit(_TRIM_CHARS))
    return when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)
