"""Parser for relay log lines: ``TIME LEVEL PEER`` followed by a connection event."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, size, split, struct, when, year

from relaylens.functions.columns import ColumnOrName, as_column, evaluate_once

_LINE_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3})"
    r" (DEBUG|ERROR)"
    r" (\([^)\r\n]*\)|)"
    r" (?:(closed)|(exception):[^\r\n]*"
    r"|(connected) to ([^ \r\n]+) on ([^ \r\n]*):(-?[0-9]{1,9}))\z"
)
# Valid lines contain no newline, so it is a safe delimiter for extracting all fields in one match.
_FIELDS_REPLACEMENT = "$1\n$2\n$3\n$4$5$6\n$7\n$8\n$9"
_TIME, _LEVEL, _PEER, _EVENT, _URL, _ADDRESS, _PORT = range(7)


def parse_log_line(line: ColumnOrName) -> Column:
    """Parse a log line into an event struct; null if the line or its timestamp is invalid."""

    def build_event(fields: Column) -> Column:
        logged_at = fields[_TIME].try_cast("timestamp_ntz")
        is_connect_event = fields[_EVENT] == "connected"
        event = struct(
            fields[_EVENT].alias("event"),
            logged_at.alias("logged_at"),
            fields[_LEVEL].alias("log_level"),
            fields[_PEER].alias("peer"),
            when(is_connect_event, fields[_URL]).alias("url"),
            when(is_connect_event, fields[_ADDRESS]).alias("listen_address"),
            when(is_connect_event, fields[_PORT].cast("long")).alias("listen_port"),
        )
        return when((size(fields) > _PORT) & (year(logged_at) > 0), event)

    fields = split(regexp_replace(line, _LINE_PATTERN, _FIELDS_REPLACEMENT), "\n")
    return when(~as_column(line).contains("\n"), evaluate_once(fields, build_event))
