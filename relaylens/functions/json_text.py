"""Strict parsing of JSON strings with no guaranteed schema.

``from_json`` ignores trailing content after the first value and reads ``7`` and ``"7"`` as the same
string; ``parse_json`` rejects duplicate keys. To get standard behavior without leaving the JVM,
``parse_object`` adds a prefix to every JSON string before parsing. Each member is then returned as
text whose first character identifies its type, which the ``as_*`` functions use to convert it.

The JVM parser also rejects valid JSON with very deep nesting or very long numbers or keys.
``fit_to_parser_limits`` re-parses long rejected inputs in Python and strips the oversized parts so
that the JVM parser accepts them.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    length,
    lit,
    regexp_replace,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from relaylens.functions.columns import ColumnOrName, as_column, evaluate_once
from relaylens.operators.batches import portable

_STRING_PREFIX = "~"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Inputs shorter than this cannot exceed any of the JVM parser's limits.
_MIN_PARSER_LIMIT = 1_000
_MAX_NESTING_DEPTH = 100
_STRING_OR_BRACKET_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[][{}]', re.DOTALL)


def parse_object(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse the given fields for ``get_member``; null unless ``text`` is a single JSON object."""
    prefixed_json = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    # The sentinel is parsed as the second item only if the input is exactly one complete value.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"items":['), prefixed_json, lit(',{"seal":"'), sentinel, lit('"}]}')
    )
    item_schema = _build_object_schema(field_names).add("seal", StringType())
    schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )

    def unwrap_object(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            get(parsed["items"], 1)["seal"] == sentinel
        )
        return when(is_valid, get(parsed["items"], 0))

    starts_as_object = as_column(text).rlike(r"\A[ \t\r\n]*\{")
    return when(
        starts_as_object,
        evaluate_once(
            from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), unwrap_object
        ),
    )


def fit_to_parser_limits(text: ColumnOrName) -> Column:
    """Shrink oversized JSON objects so ``parse_object`` accepts them. Add this as a column."""
    rejected_json = when(parse_object(text, []).isNull(), as_column(text))
    shrink_udf = arrow_udf(_within_limits, "string")
    return coalesce(
        shrink_udf(when(length(text) > _MIN_PARSER_LIMIT, rejected_json)), text
    )


def get_member(parsed: ColumnOrName, name: str) -> Column:
    """Return a member of a parsed object, using the last occurrence of a duplicate key."""
    return as_column(parsed)[_STRING_PREFIX + name]


def as_object(value: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of a nested object; null if the value is not an object."""
    return when(
        value.startswith("{"), from_json(value, _build_object_schema(field_names))
    )


def as_string(value: Column) -> Column:
    """Return the unescaped value of a string member; null for any other type."""
    return when(value.startswith(_STRING_PREFIX), substr(value, lit(2)))


def as_integer(value: Column) -> Column:
    """Return a member as a long; null unless it's a 64-bit integer with no fraction or exponent."""
    return when(value.rlike(r"\A-?[0-9]+\z"), value.try_cast("long"))


def array_length(value: Column) -> Column:
    """Return the length of an array member; null for any other type."""
    return when(value.startswith("["), json_array_length(value)).cast("long")


def _build_object_schema(field_names: Sequence[str]) -> StructType:
    return StructType(
        [StructField(_STRING_PREFIX + name, StringType()) for name in field_names]
    )


@portable
def _within_limits(texts: pa.Array) -> pa.Array:
    """Shrink each JSON string to fit the parser limits; malformed JSON becomes null."""
    if texts.null_count == len(texts):
        return texts
    return pa.array(
        [text and _shrink_json(text) for text in texts.to_pylist()], pa.string()
    )


def _shrink_json(text: str) -> str | None:
    """Validate values nested beyond ``_MAX_NESTING_DEPTH`` bottom-up and replace them with null."""
    stack, offset = [[]], 0
    try:
        for token in _STRING_OR_BRACKET_PATTERN.finditer(text):
            stack[-1].append(text[offset : token.start()])
            offset = token.end()
            if token[0] in "[{":
                stack.append([])
            stack[-1].append(token[0])
            if token[0] in "]}" and len(stack) > 1:
                value = "".join(stack.pop())
                if len(stack) > _MAX_NESTING_DEPTH:
                    _load_json(value)
                    value = " null "
                stack[-1].append(value)
        return (
            json.dumps(_load_json("".join(stack[0]) + text[offset:]))
            if len(stack) == 1
            else None
        )
    except ValueError:
        return None


def _load_json(text: str) -> object:
    """Parse strict JSON, dropping oversized keys and mapping floats and oversized ints to 0.5."""

    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(
        text,
        parse_int=lambda digits: int(digits) if len(digits) <= 20 else 0.5,
        parse_float=lambda digits: 0.5,
        parse_constant=reject_constant,
        object_pairs_hook=lambda pairs: {
            k: v for k, v in pairs if len(k) <= _MIN_PARSER_LIMIT
        },
    )
