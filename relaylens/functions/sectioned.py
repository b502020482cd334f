"""Parser for the INI-style ``key = value`` format used by credentials files.

A line whose first character is ``[`` starts a section. Any other line containing ``=`` is an entry,
split at its first ``=``. All other lines are ignored, and there is no comment syntax. A duplicate
section fully replaces the earlier one, and a duplicate key takes its last value.

Each file is a single column value, so parsing requires no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    instr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from relaylens.functions.arrays import deduplicate_by_key
from relaylens.functions.columns import ColumnOrName, evaluate_once

# Unicode whitespace, plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LINE_END_PATTERN = r"\r\n|\n|\r"
FATAL_SYNTAX_ERRORS = ("several_equals_signs", "entry_before_section")

_SECTION_START_PATTERN = rf"(?:{LINE_END_PATTERN})\["
_WHOLE_LINE_PATTERN = rf"[^\r\n]*+(?:{LINE_END_PATTERN}|\z)"
_FIRST_LINE_PATTERN = r"\A[^\r\n]*"
_ENTRY_LINE_PATTERN = r"[\r\n]([^\r\n=]*+=[^\r\n]*)"


def parse_sections(text: ColumnOrName) -> Column:
    """Parse text into an array of ``(name, body)``, keeping the last section for each name.

    Content before the first header is returned as a section with a null name.
    """
    sections = transform(
        _split_at_headers(text),
        lambda section, position: struct(
            when(position > 0, _parse_section_name(section)).alias("name"),
            section.alias("body"),
        ),
    )
    return deduplicate_by_key(sections, "name")


def parse_section_entries(body: Column) -> Column:
    """Parse a section body into an array of ``(key, value)``, keeping the last entry per key."""
    entries = transform(
        _extract_entry_lines(body),
        lambda line: struct(
            _parse_entry_key(line).alias("key"), _parse_entry_value(line).alias("value")
        ),
    )
    return deduplicate_by_key(entries, "key")


def get_entry_value(body: Column, key: str) -> Column:
    """Return the value of ``key`` in a section body, or null if it is absent."""
    matching_lines = F.filter(
        _extract_entry_lines(body), lambda line: _parse_entry_key(line) == key
    )
    return try_element_at(transform(matching_lines, _parse_entry_value), lit(-1))


def find_syntax_errors(text: ColumnOrName) -> Column:
    """Return the lines that require a lenient parser, as an array of ``(line_no, fault)``.

    Clients expect a header to end in ``]`` and a line break, and an entry to have exactly one ``=``
    and a preceding header. They do not recognize a header that is indented or follows a byte order
    mark.
    """

    def classify_error(line: Column, is_preamble: Column) -> Column:
        return (
            when(line.startswith("["), when(~line.rlike(r"\][\r\n]"), "misread_header"))
            .when(line.rlike("=[^=]*="), "several_equals_signs")
            .when(line.contains("=") & is_preamble, "entry_before_section")
            .when(line.rlike(r"\A[ \t\ufeff]+\["), "hidden_header")
        )

    def check_lines(n_preamble_lines: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(_WHOLE_LINE_PATTERN), 0),
            lambda line, index: struct(
                (index + 1).cast("long").alias("line_no"),
                classify_error(line, index < n_preamble_lines).alias("fault"),
            ),
        )

    checked_lines = evaluate_once(
        regexp_count(_split_at_headers(text)[0], lit(LINE_END_PATTERN)), check_lines
    )
    return F.filter(checked_lines, lambda line: line["fault"].isNotNull())


def _split_at_headers(text: ColumnOrName) -> Column:
    """Split text into sections in which every line but the header remainder follows a newline."""
    return split(concat(lit("\n"), text), _SECTION_START_PATTERN)


def _parse_section_name(section: Column) -> Column:
    header = rtrim(regexp_extract(section, _FIRST_LINE_PATTERN, 0), lit(WHITE_SPACE))
    return regexp_replace(header, r"\]\z", "")


def _parse_entry_key(line: Column) -> Column:
    return btrim(substring_index(line, "=", 1), lit(WHITE_SPACE))


def _parse_entry_value(line: Column) -> Column:
    return btrim(substr(line, instr(line, "=") + 1), lit(WHITE_SPACE))


def _extract_entry_lines(body: Column) -> Column:
    return regexp_extract_all(body, lit(_ENTRY_LINE_PATTERN), 1)
