"""Column expressions for string and binary data."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    substring,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from relaylens.functions.columns import ColumnOrName, as_column

_ELLIPSIS = "..."


def format_preview_cell(value: ColumnOrName, width: int = 20) -> Column:
    """Format a value as ``show`` would, truncated to at most ``width`` code points."""
    text = coalesce(as_column(value).cast("string"), lit("NULL"))
    truncated = concat(substring(text, 1, width - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > width, truncated).otherwise(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_sql(sql_text: ColumnOrName) -> Column:
    """Normalize case and whitespace, and replace each literal or list of literals with ``?``."""
    normalized = ascii_lower(regexp_replace(sql_text, r"'[^']*'|[0-9]+", "?"))
    normalized = trim(regexp_replace(normalized, r"[ \t\r\n]+", " "))
    return regexp_replace(normalized, r"\?[ ,.?]*\?", "?")


def base64_unwrapped(data: ColumnOrName) -> Column:
    """Encode as padded Base64, without the line breaks Spark inserts every 76 characters."""
    return replace(base64(data), lit("\r\n"), lit(""))


def utf8_length(data: ColumnOrName) -> Column:
    """Return the number of code points, or null if the bytes are not valid UTF-8."""
    return length(try_validate_utf8(as_column(data).cast("string"))).cast("long")
